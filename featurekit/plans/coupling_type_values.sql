-- Distinct coupling types with their pair counts.
WITH pairs AS (
  SELECT DISTINCT id, 'train' AS split, molecule_name, type FROM coupling_train
  UNION ALL
  SELECT id, 'test' AS split, molecule_name, type FROM coupling_test
)
SELECT type, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_pairs,
  count(*) FILTER (WHERE split = 'test')::BIGINT AS test_pairs,
  count(DISTINCT molecule_name)::BIGINT AS molecules
FROM pairs GROUP BY type
