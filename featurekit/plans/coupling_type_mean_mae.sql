-- Mean absolute deviation of the constant from its type mean.
WITH lab AS (
  SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant::DOUBLE AS c
  FROM coupling_train
  WHERE scalar_coupling_constant IS NOT NULL
),
means AS (SELECT type, count(*)::BIGINT AS rows, avg(c) AS mean_label FROM lab GROUP BY type)
SELECT m.type, m.rows, m.mean_label, avg(abs(l.c - m.mean_label)) AS mae
FROM lab l JOIN means m USING (type)
GROUP BY m.type, m.rows, m.mean_label
