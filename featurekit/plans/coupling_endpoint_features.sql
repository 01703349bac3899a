-- Both endpoint atoms of every pair with their distance and numeric codes.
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
endpoint AS (
  SELECT p.id, p.split, p.type, right(p.molecule_name, 6)::INTEGER AS molecule_number,
    p.atom_index_0, p.atom_index_1, (CASE p.type WHEN '1JHC' THEN 0 WHEN '2JHH' THEN 1 WHEN '1JHN' THEN 2 WHEN '2JHN' THEN 3 WHEN '2JHC' THEN 4 WHEN '3JHH' THEN 5 WHEN '3JHC' THEN 6 WHEN '3JHN' THEN 7 END)::INTEGER AS type_code,
    a.atom::INTEGER AS atom_0, a.x AS x_0, a.y AS y_0, a.z AS z_0,
    b.atom::INTEGER AS atom_1, b.x AS x_1, b.y AS y_1, b.z AS z_1,
    sqrt((a.x::DOUBLE - b.x::DOUBLE) * (a.x::DOUBLE - b.x::DOUBLE) + (a.y::DOUBLE - b.y::DOUBLE) * (a.y::DOUBLE - b.y::DOUBLE) + (a.z::DOUBLE - b.z::DOUBLE) * (a.z::DOUBLE - b.z::DOUBLE)) AS dist,
    p.scalar_coupling_constant
  FROM pairs p
  LEFT JOIN atoms a ON a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0
  LEFT JOIN atoms b ON b.molecule_name = p.molecule_name AND b.atom_index = p.atom_index_1
)
SELECT id, split, molecule_number, atom_index_0, atom_index_1, type_code, atom_0, x_0, y_0, z_0,
  atom_1, x_1, y_1, z_1, dist, scalar_coupling_constant
FROM endpoint
