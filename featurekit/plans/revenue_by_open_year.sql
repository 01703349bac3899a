-- Revenue distribution by city group and opening year.
SELECT City_Group,
  year(coalesce(try_strptime(trim(Open_Date), '%m/%d/%Y'), try_strptime(trim(Open_Date), '%Y-%m-%d')))::INTEGER AS open_year,
  count(*)::BIGINT AS restaurants, min(revenue) AS min_revenue, avg(revenue) AS mean_revenue, max(revenue) AS max_revenue
FROM restaurant_train GROUP BY 1, 2
