-- Kept house sales: every test row and training rows with a positive price.
WITH houses AS (
  SELECT *, 'train' AS split FROM house_train
  UNION ALL BY NAME
  SELECT *, 'test' AS split FROM house_test
)
SELECT Id, split, Neighborhood, Alley, SalePrice FROM houses
WHERE split = 'test' OR SalePrice > 0
