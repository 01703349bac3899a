-- The other atoms nearest each pair's midpoint, in slots 2 .. width-1.
WITH atoms AS (
  SELECT DISTINCT ON (molecule_name, atom_index)
    molecule_name, atom_index, CASE upper(trim(atom)) WHEN 'H' THEN 1 WHEN 'C' THEN 6 WHEN 'N' THEN 7 WHEN 'O' THEN 8 WHEN 'F' THEN 9 ELSE 0 END AS atom, x, y, z
  FROM atom_structures
),
pairs AS (
  SELECT DISTINCT id, 'train' AS split, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant::DOUBLE AS scalar_coupling_constant
  FROM coupling_train
  UNION ALL
  SELECT id, 'test' AS split, molecule_name, atom_index_0, atom_index_1, type,
    NULL::DOUBLE AS scalar_coupling_constant
  FROM coupling_test
),
ends AS (
  SELECT p.*, CASE p.type WHEN '1JHN' THEN 7 WHEN '2JHC' THEN 9 WHEN '2JHH' THEN 9 WHEN '2JHN' THEN 9 WHEN '3JHC' THEN 9 WHEN '1JHC' THEN 10 WHEN '3JHH' THEN 10 WHEN '3JHN' THEN 10 END AS width,
    a.x AS x_0, a.y AS y_0, a.z AS z_0, b.x AS x_1, b.y AS y_1, b.z AS z_1
  FROM pairs p
  JOIN atoms a ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
  JOIN atoms b ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1
),
cand AS (
  SELECT e.id, e.width, c.atom_index, c.atom, c.x, c.y, c.z,
    sqrt((c.x::DOUBLE - ((e.x_0::DOUBLE + e.x_1::DOUBLE) / 2.0)) * (c.x::DOUBLE - ((e.x_0::DOUBLE + e.x_1::DOUBLE) / 2.0)) + (c.y::DOUBLE - ((e.y_0::DOUBLE + e.y_1::DOUBLE) / 2.0)) * (c.y::DOUBLE - ((e.y_0::DOUBLE + e.y_1::DOUBLE) / 2.0)) + (c.z::DOUBLE - ((e.z_0::DOUBLE + e.z_1::DOUBLE) / 2.0)) * (c.z::DOUBLE - ((e.z_0::DOUBLE + e.z_1::DOUBLE) / 2.0))) AS dist_center
  FROM ends e
  JOIN atoms c ON c.molecule_name = e.molecule_name
  WHERE c.atom_index <> e.atom_index_0 AND c.atom_index <> e.atom_index_1
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY id ORDER BY dist_center, atom_index) + 1)::INTEGER AS slot
  FROM cand
  QUALIFY slot < width
)
SELECT id, slot, atom_index, atom::INTEGER AS atom, x, y, z, dist_center FROM ranked
