-- Training pairs below and at-or-above 50 Hz, summarised per type.
WITH lab AS (
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant::DOUBLE AS c
  FROM coupling_train
  WHERE scalar_coupling_constant IS NOT NULL
)
SELECT CASE WHEN c < 50 THEN 'below' ELSE 'upper' END AS band, type, count(*)::BIGINT AS rows,
  min(c) AS min, avg(c) AS mean, max(c) AS max
FROM lab GROUP BY 1, 2
