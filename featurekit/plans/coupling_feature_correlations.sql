-- Pearson r between every pair of numeric endpoint features over training pairs.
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
),
train AS (SELECT * FROM endpoint WHERE split = 'train')
SELECT 'molecule_number' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + molecule_number::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + molecule_number::DOUBLE) >= 2 AND regr_sxx(molecule_number, molecule_number) > 0 AND regr_syy(molecule_number, molecule_number) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'atom_index_0' AS col_b, count(molecule_number::DOUBLE + atom_index_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_index_0::DOUBLE) >= 2 AND regr_sxx(atom_index_0, molecule_number) > 0 AND regr_syy(atom_index_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_0, molecule_number) / sqrt(regr_sxx(atom_index_0, molecule_number) * regr_syy(atom_index_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + atom_index_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_index_0::DOUBLE) >= 2 AND regr_sxx(atom_index_0, molecule_number) > 0 AND regr_syy(atom_index_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_0, molecule_number) / sqrt(regr_sxx(atom_index_0, molecule_number) * regr_syy(atom_index_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'atom_index_1' AS col_b, count(molecule_number::DOUBLE + atom_index_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_index_1::DOUBLE) >= 2 AND regr_sxx(atom_index_1, molecule_number) > 0 AND regr_syy(atom_index_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_1, molecule_number) / sqrt(regr_sxx(atom_index_1, molecule_number) * regr_syy(atom_index_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + atom_index_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_index_1::DOUBLE) >= 2 AND regr_sxx(atom_index_1, molecule_number) > 0 AND regr_syy(atom_index_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_1, molecule_number) / sqrt(regr_sxx(atom_index_1, molecule_number) * regr_syy(atom_index_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'type_code' AS col_b, count(molecule_number::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, molecule_number) > 0 AND regr_syy(type_code, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, molecule_number) / sqrt(regr_sxx(type_code, molecule_number) * regr_syy(type_code, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, molecule_number) > 0 AND regr_syy(type_code, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, molecule_number) / sqrt(regr_sxx(type_code, molecule_number) * regr_syy(type_code, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'atom_0' AS col_b, count(molecule_number::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, molecule_number) > 0 AND regr_syy(atom_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, molecule_number) / sqrt(regr_sxx(atom_0, molecule_number) * regr_syy(atom_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, molecule_number) > 0 AND regr_syy(atom_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, molecule_number) / sqrt(regr_sxx(atom_0, molecule_number) * regr_syy(atom_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'x_0' AS col_b, count(molecule_number::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, molecule_number) > 0 AND regr_syy(x_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, molecule_number) / sqrt(regr_sxx(x_0, molecule_number) * regr_syy(x_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, molecule_number) > 0 AND regr_syy(x_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, molecule_number) / sqrt(regr_sxx(x_0, molecule_number) * regr_syy(x_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'y_0' AS col_b, count(molecule_number::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, molecule_number) > 0 AND regr_syy(y_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, molecule_number) / sqrt(regr_sxx(y_0, molecule_number) * regr_syy(y_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, molecule_number) > 0 AND regr_syy(y_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, molecule_number) / sqrt(regr_sxx(y_0, molecule_number) * regr_syy(y_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'z_0' AS col_b, count(molecule_number::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, molecule_number) > 0 AND regr_syy(z_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, molecule_number) / sqrt(regr_sxx(z_0, molecule_number) * regr_syy(z_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, molecule_number) > 0 AND regr_syy(z_0, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, molecule_number) / sqrt(regr_sxx(z_0, molecule_number) * regr_syy(z_0, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'atom_1' AS col_b, count(molecule_number::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, molecule_number) > 0 AND regr_syy(atom_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, molecule_number) / sqrt(regr_sxx(atom_1, molecule_number) * regr_syy(atom_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, molecule_number) > 0 AND regr_syy(atom_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, molecule_number) / sqrt(regr_sxx(atom_1, molecule_number) * regr_syy(atom_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'x_1' AS col_b, count(molecule_number::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, molecule_number) > 0 AND regr_syy(x_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, molecule_number) / sqrt(regr_sxx(x_1, molecule_number) * regr_syy(x_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, molecule_number) > 0 AND regr_syy(x_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, molecule_number) / sqrt(regr_sxx(x_1, molecule_number) * regr_syy(x_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'y_1' AS col_b, count(molecule_number::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, molecule_number) > 0 AND regr_syy(y_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, molecule_number) / sqrt(regr_sxx(y_1, molecule_number) * regr_syy(y_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, molecule_number) > 0 AND regr_syy(y_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, molecule_number) / sqrt(regr_sxx(y_1, molecule_number) * regr_syy(y_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'z_1' AS col_b, count(molecule_number::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, molecule_number) > 0 AND regr_syy(z_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, molecule_number) / sqrt(regr_sxx(z_1, molecule_number) * regr_syy(z_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, molecule_number) > 0 AND regr_syy(z_1, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, molecule_number) / sqrt(regr_sxx(z_1, molecule_number) * regr_syy(z_1, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'dist' AS col_b, count(molecule_number::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, molecule_number) > 0 AND regr_syy(dist, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, molecule_number) / sqrt(regr_sxx(dist, molecule_number) * regr_syy(dist, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, molecule_number) > 0 AND regr_syy(dist, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, molecule_number) / sqrt(regr_sxx(dist, molecule_number) * regr_syy(dist, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'molecule_number' AS col_a, 'scalar_coupling_constant' AS col_b, count(molecule_number::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, molecule_number) > 0 AND regr_syy(scalar_coupling_constant, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, molecule_number) / sqrt(regr_sxx(scalar_coupling_constant, molecule_number) * regr_syy(scalar_coupling_constant, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'molecule_number' AS col_b, count(molecule_number::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(molecule_number::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, molecule_number) > 0 AND regr_syy(scalar_coupling_constant, molecule_number) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, molecule_number) / sqrt(regr_sxx(scalar_coupling_constant, molecule_number) * regr_syy(scalar_coupling_constant, molecule_number)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + atom_index_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_index_0::DOUBLE) >= 2 AND regr_sxx(atom_index_0, atom_index_0) > 0 AND regr_syy(atom_index_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'atom_index_1' AS col_b, count(atom_index_0::DOUBLE + atom_index_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_index_1::DOUBLE) >= 2 AND regr_sxx(atom_index_1, atom_index_0) > 0 AND regr_syy(atom_index_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_1, atom_index_0) / sqrt(regr_sxx(atom_index_1, atom_index_0) * regr_syy(atom_index_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + atom_index_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_index_1::DOUBLE) >= 2 AND regr_sxx(atom_index_1, atom_index_0) > 0 AND regr_syy(atom_index_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_index_1, atom_index_0) / sqrt(regr_sxx(atom_index_1, atom_index_0) * regr_syy(atom_index_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'type_code' AS col_b, count(atom_index_0::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, atom_index_0) > 0 AND regr_syy(type_code, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, atom_index_0) / sqrt(regr_sxx(type_code, atom_index_0) * regr_syy(type_code, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, atom_index_0) > 0 AND regr_syy(type_code, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, atom_index_0) / sqrt(regr_sxx(type_code, atom_index_0) * regr_syy(type_code, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'atom_0' AS col_b, count(atom_index_0::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, atom_index_0) > 0 AND regr_syy(atom_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, atom_index_0) / sqrt(regr_sxx(atom_0, atom_index_0) * regr_syy(atom_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, atom_index_0) > 0 AND regr_syy(atom_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, atom_index_0) / sqrt(regr_sxx(atom_0, atom_index_0) * regr_syy(atom_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'x_0' AS col_b, count(atom_index_0::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_index_0) > 0 AND regr_syy(x_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_index_0) / sqrt(regr_sxx(x_0, atom_index_0) * regr_syy(x_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_index_0) > 0 AND regr_syy(x_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_index_0) / sqrt(regr_sxx(x_0, atom_index_0) * regr_syy(x_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'y_0' AS col_b, count(atom_index_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_index_0) > 0 AND regr_syy(y_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_index_0) / sqrt(regr_sxx(y_0, atom_index_0) * regr_syy(y_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_index_0) > 0 AND regr_syy(y_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_index_0) / sqrt(regr_sxx(y_0, atom_index_0) * regr_syy(y_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'z_0' AS col_b, count(atom_index_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_index_0) > 0 AND regr_syy(z_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_index_0) / sqrt(regr_sxx(z_0, atom_index_0) * regr_syy(z_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_index_0) > 0 AND regr_syy(z_0, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_index_0) / sqrt(regr_sxx(z_0, atom_index_0) * regr_syy(z_0, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'atom_1' AS col_b, count(atom_index_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_index_0) > 0 AND regr_syy(atom_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_index_0) / sqrt(regr_sxx(atom_1, atom_index_0) * regr_syy(atom_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_index_0) > 0 AND regr_syy(atom_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_index_0) / sqrt(regr_sxx(atom_1, atom_index_0) * regr_syy(atom_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'x_1' AS col_b, count(atom_index_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_index_0) > 0 AND regr_syy(x_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_index_0) / sqrt(regr_sxx(x_1, atom_index_0) * regr_syy(x_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_index_0) > 0 AND regr_syy(x_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_index_0) / sqrt(regr_sxx(x_1, atom_index_0) * regr_syy(x_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'y_1' AS col_b, count(atom_index_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_index_0) > 0 AND regr_syy(y_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_index_0) / sqrt(regr_sxx(y_1, atom_index_0) * regr_syy(y_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_index_0) > 0 AND regr_syy(y_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_index_0) / sqrt(regr_sxx(y_1, atom_index_0) * regr_syy(y_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'z_1' AS col_b, count(atom_index_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_index_0) > 0 AND regr_syy(z_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_index_0) / sqrt(regr_sxx(z_1, atom_index_0) * regr_syy(z_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_index_0) > 0 AND regr_syy(z_1, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_index_0) / sqrt(regr_sxx(z_1, atom_index_0) * regr_syy(z_1, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'dist' AS col_b, count(atom_index_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_index_0) > 0 AND regr_syy(dist, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_index_0) / sqrt(regr_sxx(dist, atom_index_0) * regr_syy(dist, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_index_0) > 0 AND regr_syy(dist, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_index_0) / sqrt(regr_sxx(dist, atom_index_0) * regr_syy(dist, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_0' AS col_a, 'scalar_coupling_constant' AS col_b, count(atom_index_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_index_0) > 0 AND regr_syy(scalar_coupling_constant, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_index_0) / sqrt(regr_sxx(scalar_coupling_constant, atom_index_0) * regr_syy(scalar_coupling_constant, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'atom_index_0' AS col_b, count(atom_index_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_index_0) > 0 AND regr_syy(scalar_coupling_constant, atom_index_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_index_0) / sqrt(regr_sxx(scalar_coupling_constant, atom_index_0) * regr_syy(scalar_coupling_constant, atom_index_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + atom_index_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + atom_index_1::DOUBLE) >= 2 AND regr_sxx(atom_index_1, atom_index_1) > 0 AND regr_syy(atom_index_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'type_code' AS col_b, count(atom_index_1::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, atom_index_1) > 0 AND regr_syy(type_code, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, atom_index_1) / sqrt(regr_sxx(type_code, atom_index_1) * regr_syy(type_code, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, atom_index_1) > 0 AND regr_syy(type_code, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(type_code, atom_index_1) / sqrt(regr_sxx(type_code, atom_index_1) * regr_syy(type_code, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'atom_0' AS col_b, count(atom_index_1::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, atom_index_1) > 0 AND regr_syy(atom_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, atom_index_1) / sqrt(regr_sxx(atom_0, atom_index_1) * regr_syy(atom_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, atom_index_1) > 0 AND regr_syy(atom_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, atom_index_1) / sqrt(regr_sxx(atom_0, atom_index_1) * regr_syy(atom_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'x_0' AS col_b, count(atom_index_1::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_index_1) > 0 AND regr_syy(x_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_index_1) / sqrt(regr_sxx(x_0, atom_index_1) * regr_syy(x_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_index_1) > 0 AND regr_syy(x_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_index_1) / sqrt(regr_sxx(x_0, atom_index_1) * regr_syy(x_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'y_0' AS col_b, count(atom_index_1::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_index_1) > 0 AND regr_syy(y_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_index_1) / sqrt(regr_sxx(y_0, atom_index_1) * regr_syy(y_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_index_1) > 0 AND regr_syy(y_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_index_1) / sqrt(regr_sxx(y_0, atom_index_1) * regr_syy(y_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'z_0' AS col_b, count(atom_index_1::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_index_1) > 0 AND regr_syy(z_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_index_1) / sqrt(regr_sxx(z_0, atom_index_1) * regr_syy(z_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_index_1) > 0 AND regr_syy(z_0, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_index_1) / sqrt(regr_sxx(z_0, atom_index_1) * regr_syy(z_0, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'atom_1' AS col_b, count(atom_index_1::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_index_1) > 0 AND regr_syy(atom_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_index_1) / sqrt(regr_sxx(atom_1, atom_index_1) * regr_syy(atom_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_index_1) > 0 AND regr_syy(atom_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_index_1) / sqrt(regr_sxx(atom_1, atom_index_1) * regr_syy(atom_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'x_1' AS col_b, count(atom_index_1::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_index_1) > 0 AND regr_syy(x_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_index_1) / sqrt(regr_sxx(x_1, atom_index_1) * regr_syy(x_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_index_1) > 0 AND regr_syy(x_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_index_1) / sqrt(regr_sxx(x_1, atom_index_1) * regr_syy(x_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'y_1' AS col_b, count(atom_index_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_index_1) > 0 AND regr_syy(y_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_index_1) / sqrt(regr_sxx(y_1, atom_index_1) * regr_syy(y_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_index_1) > 0 AND regr_syy(y_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_index_1) / sqrt(regr_sxx(y_1, atom_index_1) * regr_syy(y_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'z_1' AS col_b, count(atom_index_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_index_1) > 0 AND regr_syy(z_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_index_1) / sqrt(regr_sxx(z_1, atom_index_1) * regr_syy(z_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_index_1) > 0 AND regr_syy(z_1, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_index_1) / sqrt(regr_sxx(z_1, atom_index_1) * regr_syy(z_1, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'dist' AS col_b, count(atom_index_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_index_1) > 0 AND regr_syy(dist, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_index_1) / sqrt(regr_sxx(dist, atom_index_1) * regr_syy(dist, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_index_1) > 0 AND regr_syy(dist, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_index_1) / sqrt(regr_sxx(dist, atom_index_1) * regr_syy(dist, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_index_1' AS col_a, 'scalar_coupling_constant' AS col_b, count(atom_index_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_index_1) > 0 AND regr_syy(scalar_coupling_constant, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_index_1) / sqrt(regr_sxx(scalar_coupling_constant, atom_index_1) * regr_syy(scalar_coupling_constant, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'atom_index_1' AS col_b, count(atom_index_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_index_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_index_1) > 0 AND regr_syy(scalar_coupling_constant, atom_index_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_index_1) / sqrt(regr_sxx(scalar_coupling_constant, atom_index_1) * regr_syy(scalar_coupling_constant, atom_index_1)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + type_code::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + type_code::DOUBLE) >= 2 AND regr_sxx(type_code, type_code) > 0 AND regr_syy(type_code, type_code) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'atom_0' AS col_b, count(type_code::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, type_code) > 0 AND regr_syy(atom_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, type_code) / sqrt(regr_sxx(atom_0, type_code) * regr_syy(atom_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, type_code) > 0 AND regr_syy(atom_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_0, type_code) / sqrt(regr_sxx(atom_0, type_code) * regr_syy(atom_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'x_0' AS col_b, count(type_code::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, type_code) > 0 AND regr_syy(x_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, type_code) / sqrt(regr_sxx(x_0, type_code) * regr_syy(x_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, type_code) > 0 AND regr_syy(x_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, type_code) / sqrt(regr_sxx(x_0, type_code) * regr_syy(x_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'y_0' AS col_b, count(type_code::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, type_code) > 0 AND regr_syy(y_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, type_code) / sqrt(regr_sxx(y_0, type_code) * regr_syy(y_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, type_code) > 0 AND regr_syy(y_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, type_code) / sqrt(regr_sxx(y_0, type_code) * regr_syy(y_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'z_0' AS col_b, count(type_code::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, type_code) > 0 AND regr_syy(z_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, type_code) / sqrt(regr_sxx(z_0, type_code) * regr_syy(z_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, type_code) > 0 AND regr_syy(z_0, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, type_code) / sqrt(regr_sxx(z_0, type_code) * regr_syy(z_0, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'atom_1' AS col_b, count(type_code::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, type_code) > 0 AND regr_syy(atom_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, type_code) / sqrt(regr_sxx(atom_1, type_code) * regr_syy(atom_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, type_code) > 0 AND regr_syy(atom_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, type_code) / sqrt(regr_sxx(atom_1, type_code) * regr_syy(atom_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'x_1' AS col_b, count(type_code::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, type_code) > 0 AND regr_syy(x_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, type_code) / sqrt(regr_sxx(x_1, type_code) * regr_syy(x_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, type_code) > 0 AND regr_syy(x_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, type_code) / sqrt(regr_sxx(x_1, type_code) * regr_syy(x_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'y_1' AS col_b, count(type_code::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, type_code) > 0 AND regr_syy(y_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, type_code) / sqrt(regr_sxx(y_1, type_code) * regr_syy(y_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, type_code) > 0 AND regr_syy(y_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, type_code) / sqrt(regr_sxx(y_1, type_code) * regr_syy(y_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'z_1' AS col_b, count(type_code::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, type_code) > 0 AND regr_syy(z_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, type_code) / sqrt(regr_sxx(z_1, type_code) * regr_syy(z_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, type_code) > 0 AND regr_syy(z_1, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, type_code) / sqrt(regr_sxx(z_1, type_code) * regr_syy(z_1, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'dist' AS col_b, count(type_code::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, type_code) > 0 AND regr_syy(dist, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, type_code) / sqrt(regr_sxx(dist, type_code) * regr_syy(dist, type_code)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, type_code) > 0 AND regr_syy(dist, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, type_code) / sqrt(regr_sxx(dist, type_code) * regr_syy(dist, type_code)))) END AS r FROM train
UNION ALL
SELECT 'type_code' AS col_a, 'scalar_coupling_constant' AS col_b, count(type_code::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, type_code) > 0 AND regr_syy(scalar_coupling_constant, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, type_code) / sqrt(regr_sxx(scalar_coupling_constant, type_code) * regr_syy(scalar_coupling_constant, type_code)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'type_code' AS col_b, count(type_code::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(type_code::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, type_code) > 0 AND regr_syy(scalar_coupling_constant, type_code) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, type_code) / sqrt(regr_sxx(scalar_coupling_constant, type_code) * regr_syy(scalar_coupling_constant, type_code)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + atom_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + atom_0::DOUBLE) >= 2 AND regr_sxx(atom_0, atom_0) > 0 AND regr_syy(atom_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'x_0' AS col_b, count(atom_0::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_0) > 0 AND regr_syy(x_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_0) / sqrt(regr_sxx(x_0, atom_0) * regr_syy(x_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, atom_0) > 0 AND regr_syy(x_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_0, atom_0) / sqrt(regr_sxx(x_0, atom_0) * regr_syy(x_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'y_0' AS col_b, count(atom_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_0) > 0 AND regr_syy(y_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_0) / sqrt(regr_sxx(y_0, atom_0) * regr_syy(y_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, atom_0) > 0 AND regr_syy(y_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, atom_0) / sqrt(regr_sxx(y_0, atom_0) * regr_syy(y_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'z_0' AS col_b, count(atom_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_0) > 0 AND regr_syy(z_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_0) / sqrt(regr_sxx(z_0, atom_0) * regr_syy(z_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, atom_0) > 0 AND regr_syy(z_0, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, atom_0) / sqrt(regr_sxx(z_0, atom_0) * regr_syy(z_0, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'atom_1' AS col_b, count(atom_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_0) > 0 AND regr_syy(atom_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_0) / sqrt(regr_sxx(atom_1, atom_0) * regr_syy(atom_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_0) > 0 AND regr_syy(atom_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, atom_0) / sqrt(regr_sxx(atom_1, atom_0) * regr_syy(atom_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'x_1' AS col_b, count(atom_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_0) > 0 AND regr_syy(x_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_0) / sqrt(regr_sxx(x_1, atom_0) * regr_syy(x_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_0) > 0 AND regr_syy(x_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_0) / sqrt(regr_sxx(x_1, atom_0) * regr_syy(x_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'y_1' AS col_b, count(atom_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_0) > 0 AND regr_syy(y_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_0) / sqrt(regr_sxx(y_1, atom_0) * regr_syy(y_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_0) > 0 AND regr_syy(y_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_0) / sqrt(regr_sxx(y_1, atom_0) * regr_syy(y_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'z_1' AS col_b, count(atom_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_0) > 0 AND regr_syy(z_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_0) / sqrt(regr_sxx(z_1, atom_0) * regr_syy(z_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_0) > 0 AND regr_syy(z_1, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_0) / sqrt(regr_sxx(z_1, atom_0) * regr_syy(z_1, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'dist' AS col_b, count(atom_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_0) > 0 AND regr_syy(dist, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_0) / sqrt(regr_sxx(dist, atom_0) * regr_syy(dist, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_0) > 0 AND regr_syy(dist, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_0) / sqrt(regr_sxx(dist, atom_0) * regr_syy(dist, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_0' AS col_a, 'scalar_coupling_constant' AS col_b, count(atom_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_0) > 0 AND regr_syy(scalar_coupling_constant, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_0) / sqrt(regr_sxx(scalar_coupling_constant, atom_0) * regr_syy(scalar_coupling_constant, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'atom_0' AS col_b, count(atom_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_0) > 0 AND regr_syy(scalar_coupling_constant, atom_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_0) / sqrt(regr_sxx(scalar_coupling_constant, atom_0) * regr_syy(scalar_coupling_constant, atom_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + x_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + x_0::DOUBLE) >= 2 AND regr_sxx(x_0, x_0) > 0 AND regr_syy(x_0, x_0) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'y_0' AS col_b, count(x_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, x_0) > 0 AND regr_syy(y_0, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, x_0) / sqrt(regr_sxx(y_0, x_0) * regr_syy(y_0, x_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, x_0) > 0 AND regr_syy(y_0, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_0, x_0) / sqrt(regr_sxx(y_0, x_0) * regr_syy(y_0, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'z_0' AS col_b, count(x_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, x_0) > 0 AND regr_syy(z_0, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, x_0) / sqrt(regr_sxx(z_0, x_0) * regr_syy(z_0, x_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, x_0) > 0 AND regr_syy(z_0, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, x_0) / sqrt(regr_sxx(z_0, x_0) * regr_syy(z_0, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'atom_1' AS col_b, count(x_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, x_0) > 0 AND regr_syy(atom_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, x_0) / sqrt(regr_sxx(atom_1, x_0) * regr_syy(atom_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, x_0) > 0 AND regr_syy(atom_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, x_0) / sqrt(regr_sxx(atom_1, x_0) * regr_syy(atom_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'x_1' AS col_b, count(x_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, x_0) > 0 AND regr_syy(x_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, x_0) / sqrt(regr_sxx(x_1, x_0) * regr_syy(x_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, x_0) > 0 AND regr_syy(x_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, x_0) / sqrt(regr_sxx(x_1, x_0) * regr_syy(x_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'y_1' AS col_b, count(x_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, x_0) > 0 AND regr_syy(y_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, x_0) / sqrt(regr_sxx(y_1, x_0) * regr_syy(y_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, x_0) > 0 AND regr_syy(y_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, x_0) / sqrt(regr_sxx(y_1, x_0) * regr_syy(y_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'z_1' AS col_b, count(x_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, x_0) > 0 AND regr_syy(z_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, x_0) / sqrt(regr_sxx(z_1, x_0) * regr_syy(z_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, x_0) > 0 AND regr_syy(z_1, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, x_0) / sqrt(regr_sxx(z_1, x_0) * regr_syy(z_1, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'dist' AS col_b, count(x_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, x_0) > 0 AND regr_syy(dist, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, x_0) / sqrt(regr_sxx(dist, x_0) * regr_syy(dist, x_0)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, x_0) > 0 AND regr_syy(dist, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, x_0) / sqrt(regr_sxx(dist, x_0) * regr_syy(dist, x_0)))) END AS r FROM train
UNION ALL
SELECT 'x_0' AS col_a, 'scalar_coupling_constant' AS col_b, count(x_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, x_0) > 0 AND regr_syy(scalar_coupling_constant, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, x_0) / sqrt(regr_sxx(scalar_coupling_constant, x_0) * regr_syy(scalar_coupling_constant, x_0)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'x_0' AS col_b, count(x_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, x_0) > 0 AND regr_syy(scalar_coupling_constant, x_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, x_0) / sqrt(regr_sxx(scalar_coupling_constant, x_0) * regr_syy(scalar_coupling_constant, x_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + y_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + y_0::DOUBLE) >= 2 AND regr_sxx(y_0, y_0) > 0 AND regr_syy(y_0, y_0) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'z_0' AS col_b, count(y_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, y_0) > 0 AND regr_syy(z_0, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, y_0) / sqrt(regr_sxx(z_0, y_0) * regr_syy(z_0, y_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, y_0) > 0 AND regr_syy(z_0, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_0, y_0) / sqrt(regr_sxx(z_0, y_0) * regr_syy(z_0, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'atom_1' AS col_b, count(y_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, y_0) > 0 AND regr_syy(atom_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, y_0) / sqrt(regr_sxx(atom_1, y_0) * regr_syy(atom_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, y_0) > 0 AND regr_syy(atom_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, y_0) / sqrt(regr_sxx(atom_1, y_0) * regr_syy(atom_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'x_1' AS col_b, count(y_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, y_0) > 0 AND regr_syy(x_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, y_0) / sqrt(regr_sxx(x_1, y_0) * regr_syy(x_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, y_0) > 0 AND regr_syy(x_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, y_0) / sqrt(regr_sxx(x_1, y_0) * regr_syy(x_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'y_1' AS col_b, count(y_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, y_0) > 0 AND regr_syy(y_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, y_0) / sqrt(regr_sxx(y_1, y_0) * regr_syy(y_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, y_0) > 0 AND regr_syy(y_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, y_0) / sqrt(regr_sxx(y_1, y_0) * regr_syy(y_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'z_1' AS col_b, count(y_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, y_0) > 0 AND regr_syy(z_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, y_0) / sqrt(regr_sxx(z_1, y_0) * regr_syy(z_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, y_0) > 0 AND regr_syy(z_1, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, y_0) / sqrt(regr_sxx(z_1, y_0) * regr_syy(z_1, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'dist' AS col_b, count(y_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, y_0) > 0 AND regr_syy(dist, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, y_0) / sqrt(regr_sxx(dist, y_0) * regr_syy(dist, y_0)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, y_0) > 0 AND regr_syy(dist, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, y_0) / sqrt(regr_sxx(dist, y_0) * regr_syy(dist, y_0)))) END AS r FROM train
UNION ALL
SELECT 'y_0' AS col_a, 'scalar_coupling_constant' AS col_b, count(y_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, y_0) > 0 AND regr_syy(scalar_coupling_constant, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, y_0) / sqrt(regr_sxx(scalar_coupling_constant, y_0) * regr_syy(scalar_coupling_constant, y_0)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'y_0' AS col_b, count(y_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, y_0) > 0 AND regr_syy(scalar_coupling_constant, y_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, y_0) / sqrt(regr_sxx(scalar_coupling_constant, y_0) * regr_syy(scalar_coupling_constant, y_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + z_0::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + z_0::DOUBLE) >= 2 AND regr_sxx(z_0, z_0) > 0 AND regr_syy(z_0, z_0) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'atom_1' AS col_b, count(z_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, z_0) > 0 AND regr_syy(atom_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, z_0) / sqrt(regr_sxx(atom_1, z_0) * regr_syy(atom_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, z_0) > 0 AND regr_syy(atom_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(atom_1, z_0) / sqrt(regr_sxx(atom_1, z_0) * regr_syy(atom_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'x_1' AS col_b, count(z_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, z_0) > 0 AND regr_syy(x_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, z_0) / sqrt(regr_sxx(x_1, z_0) * regr_syy(x_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, z_0) > 0 AND regr_syy(x_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, z_0) / sqrt(regr_sxx(x_1, z_0) * regr_syy(x_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'y_1' AS col_b, count(z_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, z_0) > 0 AND regr_syy(y_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, z_0) / sqrt(regr_sxx(y_1, z_0) * regr_syy(y_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, z_0) > 0 AND regr_syy(y_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, z_0) / sqrt(regr_sxx(y_1, z_0) * regr_syy(y_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'z_1' AS col_b, count(z_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, z_0) > 0 AND regr_syy(z_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, z_0) / sqrt(regr_sxx(z_1, z_0) * regr_syy(z_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, z_0) > 0 AND regr_syy(z_1, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, z_0) / sqrt(regr_sxx(z_1, z_0) * regr_syy(z_1, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'dist' AS col_b, count(z_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, z_0) > 0 AND regr_syy(dist, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, z_0) / sqrt(regr_sxx(dist, z_0) * regr_syy(dist, z_0)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, z_0) > 0 AND regr_syy(dist, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, z_0) / sqrt(regr_sxx(dist, z_0) * regr_syy(dist, z_0)))) END AS r FROM train
UNION ALL
SELECT 'z_0' AS col_a, 'scalar_coupling_constant' AS col_b, count(z_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, z_0) > 0 AND regr_syy(scalar_coupling_constant, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, z_0) / sqrt(regr_sxx(scalar_coupling_constant, z_0) * regr_syy(scalar_coupling_constant, z_0)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'z_0' AS col_b, count(z_0::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_0::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, z_0) > 0 AND regr_syy(scalar_coupling_constant, z_0) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, z_0) / sqrt(regr_sxx(scalar_coupling_constant, z_0) * regr_syy(scalar_coupling_constant, z_0)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + atom_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + atom_1::DOUBLE) >= 2 AND regr_sxx(atom_1, atom_1) > 0 AND regr_syy(atom_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'x_1' AS col_b, count(atom_1::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_1) > 0 AND regr_syy(x_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_1) / sqrt(regr_sxx(x_1, atom_1) * regr_syy(x_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, atom_1) > 0 AND regr_syy(x_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(x_1, atom_1) / sqrt(regr_sxx(x_1, atom_1) * regr_syy(x_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'y_1' AS col_b, count(atom_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_1) > 0 AND regr_syy(y_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_1) / sqrt(regr_sxx(y_1, atom_1) * regr_syy(y_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, atom_1) > 0 AND regr_syy(y_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, atom_1) / sqrt(regr_sxx(y_1, atom_1) * regr_syy(y_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'z_1' AS col_b, count(atom_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_1) > 0 AND regr_syy(z_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_1) / sqrt(regr_sxx(z_1, atom_1) * regr_syy(z_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, atom_1) > 0 AND regr_syy(z_1, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, atom_1) / sqrt(regr_sxx(z_1, atom_1) * regr_syy(z_1, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'dist' AS col_b, count(atom_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_1) > 0 AND regr_syy(dist, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_1) / sqrt(regr_sxx(dist, atom_1) * regr_syy(dist, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, atom_1) > 0 AND regr_syy(dist, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, atom_1) / sqrt(regr_sxx(dist, atom_1) * regr_syy(dist, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'atom_1' AS col_a, 'scalar_coupling_constant' AS col_b, count(atom_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_1) > 0 AND regr_syy(scalar_coupling_constant, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_1) / sqrt(regr_sxx(scalar_coupling_constant, atom_1) * regr_syy(scalar_coupling_constant, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'atom_1' AS col_b, count(atom_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(atom_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, atom_1) > 0 AND regr_syy(scalar_coupling_constant, atom_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, atom_1) / sqrt(regr_sxx(scalar_coupling_constant, atom_1) * regr_syy(scalar_coupling_constant, atom_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'x_1' AS col_b, count(x_1::DOUBLE + x_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + x_1::DOUBLE) >= 2 AND regr_sxx(x_1, x_1) > 0 AND regr_syy(x_1, x_1) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'y_1' AS col_b, count(x_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, x_1) > 0 AND regr_syy(y_1, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, x_1) / sqrt(regr_sxx(y_1, x_1) * regr_syy(y_1, x_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'x_1' AS col_b, count(x_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, x_1) > 0 AND regr_syy(y_1, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y_1, x_1) / sqrt(regr_sxx(y_1, x_1) * regr_syy(y_1, x_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'z_1' AS col_b, count(x_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, x_1) > 0 AND regr_syy(z_1, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, x_1) / sqrt(regr_sxx(z_1, x_1) * regr_syy(z_1, x_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'x_1' AS col_b, count(x_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, x_1) > 0 AND regr_syy(z_1, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, x_1) / sqrt(regr_sxx(z_1, x_1) * regr_syy(z_1, x_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'dist' AS col_b, count(x_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, x_1) > 0 AND regr_syy(dist, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, x_1) / sqrt(regr_sxx(dist, x_1) * regr_syy(dist, x_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'x_1' AS col_b, count(x_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, x_1) > 0 AND regr_syy(dist, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, x_1) / sqrt(regr_sxx(dist, x_1) * regr_syy(dist, x_1)))) END AS r FROM train
UNION ALL
SELECT 'x_1' AS col_a, 'scalar_coupling_constant' AS col_b, count(x_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, x_1) > 0 AND regr_syy(scalar_coupling_constant, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, x_1) / sqrt(regr_sxx(scalar_coupling_constant, x_1) * regr_syy(scalar_coupling_constant, x_1)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'x_1' AS col_b, count(x_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(x_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, x_1) > 0 AND regr_syy(scalar_coupling_constant, x_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, x_1) / sqrt(regr_sxx(scalar_coupling_constant, x_1) * regr_syy(scalar_coupling_constant, x_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'y_1' AS col_b, count(y_1::DOUBLE + y_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + y_1::DOUBLE) >= 2 AND regr_sxx(y_1, y_1) > 0 AND regr_syy(y_1, y_1) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'z_1' AS col_b, count(y_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, y_1) > 0 AND regr_syy(z_1, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, y_1) / sqrt(regr_sxx(z_1, y_1) * regr_syy(z_1, y_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'y_1' AS col_b, count(y_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, y_1) > 0 AND regr_syy(z_1, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(z_1, y_1) / sqrt(regr_sxx(z_1, y_1) * regr_syy(z_1, y_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'dist' AS col_b, count(y_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, y_1) > 0 AND regr_syy(dist, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, y_1) / sqrt(regr_sxx(dist, y_1) * regr_syy(dist, y_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'y_1' AS col_b, count(y_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, y_1) > 0 AND regr_syy(dist, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, y_1) / sqrt(regr_sxx(dist, y_1) * regr_syy(dist, y_1)))) END AS r FROM train
UNION ALL
SELECT 'y_1' AS col_a, 'scalar_coupling_constant' AS col_b, count(y_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, y_1) > 0 AND regr_syy(scalar_coupling_constant, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, y_1) / sqrt(regr_sxx(scalar_coupling_constant, y_1) * regr_syy(scalar_coupling_constant, y_1)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'y_1' AS col_b, count(y_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(y_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, y_1) > 0 AND regr_syy(scalar_coupling_constant, y_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, y_1) / sqrt(regr_sxx(scalar_coupling_constant, y_1) * regr_syy(scalar_coupling_constant, y_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'z_1' AS col_b, count(z_1::DOUBLE + z_1::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_1::DOUBLE + z_1::DOUBLE) >= 2 AND regr_sxx(z_1, z_1) > 0 AND regr_syy(z_1, z_1) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'dist' AS col_b, count(z_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, z_1) > 0 AND regr_syy(dist, z_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, z_1) / sqrt(regr_sxx(dist, z_1) * regr_syy(dist, z_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'z_1' AS col_b, count(z_1::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_1::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, z_1) > 0 AND regr_syy(dist, z_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(dist, z_1) / sqrt(regr_sxx(dist, z_1) * regr_syy(dist, z_1)))) END AS r FROM train
UNION ALL
SELECT 'z_1' AS col_a, 'scalar_coupling_constant' AS col_b, count(z_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, z_1) > 0 AND regr_syy(scalar_coupling_constant, z_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, z_1) / sqrt(regr_sxx(scalar_coupling_constant, z_1) * regr_syy(scalar_coupling_constant, z_1)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'z_1' AS col_b, count(z_1::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(z_1::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, z_1) > 0 AND regr_syy(scalar_coupling_constant, z_1) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, z_1) / sqrt(regr_sxx(scalar_coupling_constant, z_1) * regr_syy(scalar_coupling_constant, z_1)))) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'dist' AS col_b, count(dist::DOUBLE + dist::DOUBLE)::BIGINT AS rows, CASE WHEN count(dist::DOUBLE + dist::DOUBLE) >= 2 AND regr_sxx(dist, dist) > 0 AND regr_syy(dist, dist) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
UNION ALL
SELECT 'dist' AS col_a, 'scalar_coupling_constant' AS col_b, count(dist::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(dist::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, dist) > 0 AND regr_syy(scalar_coupling_constant, dist) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, dist) / sqrt(regr_sxx(scalar_coupling_constant, dist) * regr_syy(scalar_coupling_constant, dist)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'dist' AS col_b, count(dist::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(dist::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, dist) > 0 AND regr_syy(scalar_coupling_constant, dist) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(scalar_coupling_constant, dist) / sqrt(regr_sxx(scalar_coupling_constant, dist) * regr_syy(scalar_coupling_constant, dist)))) END AS r FROM train
UNION ALL
SELECT 'scalar_coupling_constant' AS col_a, 'scalar_coupling_constant' AS col_b, count(scalar_coupling_constant::DOUBLE + scalar_coupling_constant::DOUBLE)::BIGINT AS rows, CASE WHEN count(scalar_coupling_constant::DOUBLE + scalar_coupling_constant::DOUBLE) >= 2 AND regr_sxx(scalar_coupling_constant, scalar_coupling_constant) > 0 AND regr_syy(scalar_coupling_constant, scalar_coupling_constant) > 0 THEN greatest(-1.0, least(1.0, 1.0)) END AS r FROM train
