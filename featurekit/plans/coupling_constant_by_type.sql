-- Summary of the constant per type with interpolated quartiles.
WITH lab AS (
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant::DOUBLE AS c
  FROM coupling_train
  WHERE scalar_coupling_constant IS NOT NULL
)
SELECT type, count(c)::BIGINT AS count, avg(c) AS mean,
  CASE WHEN count(c) >= 2 THEN stddev_samp(c) END AS std, min(c) AS min,
  quantile_cont(c, 0.25) AS q25, quantile_cont(c, 0.5) AS q50, quantile_cont(c, 0.75) AS q75,
  max(c) AS max
FROM lab GROUP BY type
