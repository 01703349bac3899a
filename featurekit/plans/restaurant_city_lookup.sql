-- Each restaurant's city area and density, exact-text match.
WITH shops AS (
  SELECT *, 'train' AS split FROM restaurant_train
  UNION ALL BY NAME
  SELECT *, 'test' AS split FROM restaurant_test
),
dated AS (
  SELECT *, coalesce(try_strptime(trim(Open_Date), '%m/%d/%Y'), try_strptime(trim(Open_Date), '%Y-%m-%d'))::DATE AS open_date
  FROM shops
)
SELECT s.Id, s.split, s.City, c.Area, c.Density FROM shops s LEFT JOIN city_info c ON c.City_name = s.City
