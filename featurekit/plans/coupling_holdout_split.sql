-- Seeded split with exactly ceil(0.2 n) holdout pairs per type (seed 42).
WITH lab AS (
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant::DOUBLE AS c
  FROM coupling_train
  WHERE scalar_coupling_constant IS NOT NULL
),
hashed AS (SELECT id, type, ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT AS h FROM lab),
ranked AS (
  SELECT id, type, row_number() OVER (PARTITION BY type ORDER BY h, id) AS rn,
    count(*) OVER (PARTITION BY type) AS n
  FROM hashed
)
SELECT id, type, CASE WHEN rn <= ceil(round(0.2 * n, 9)) THEN 'holdout' ELSE 'train' END AS part
FROM ranked
