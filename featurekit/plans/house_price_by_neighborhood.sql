-- Sale price distribution per neighbourhood.
SELECT Neighborhood, count(*)::BIGINT AS houses, avg(SalePrice::DOUBLE) AS mean_price,
  quantile_cont(SalePrice::DOUBLE, 0.5) AS median_price, avg(ln(SalePrice::DOUBLE)) AS mean_log_price
FROM house_train GROUP BY Neighborhood
