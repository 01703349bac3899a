-- Seeded holdout of a third of houses and a tenth of restaurants (seed 42).
WITH h AS (
  SELECT 'house' AS table_name, Id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || Id::VARCHAR), 1, 15))::BIGINT, Id) AS rn, count(*) OVER () AS n FROM house_train
),
r AS (
  SELECT 'restaurant' AS table_name, Id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || Id::VARCHAR), 1, 15))::BIGINT, Id) AS rn, count(*) OVER () AS n FROM restaurant_train
)
SELECT table_name, Id, CASE WHEN rn <= ceil(round(0.33 * n, 9)) THEN 'holdout' ELSE 'train' END AS part FROM h
UNION ALL
SELECT table_name, Id, CASE WHEN rn <= ceil(round(0.1 * n, 9)) THEN 'holdout' ELSE 'train' END AS part FROM r
