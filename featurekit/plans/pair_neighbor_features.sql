-- Neighbour features of every pair: kinds of the nearest atoms and distances among the first slots.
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
),
wide AS (
  SELECT e.id, e.split, e.type, e.width, e.scalar_coupling_constant,
    e.x_0, e.y_0, e.z_0, e.x_1, e.y_1, e.z_1,
    max(CASE WHEN r.slot = 2 THEN r.atom END) AS atom_2,
    max(CASE WHEN r.slot = 2 THEN r.x END) AS x_2,
    max(CASE WHEN r.slot = 2 THEN r.y END) AS y_2,
    max(CASE WHEN r.slot = 2 THEN r.z END) AS z_2,
    max(CASE WHEN r.slot = 3 THEN r.atom END) AS atom_3,
    max(CASE WHEN r.slot = 3 THEN r.x END) AS x_3,
    max(CASE WHEN r.slot = 3 THEN r.y END) AS y_3,
    max(CASE WHEN r.slot = 3 THEN r.z END) AS z_3,
    max(CASE WHEN r.slot = 4 THEN r.atom END) AS atom_4,
    max(CASE WHEN r.slot = 4 THEN r.x END) AS x_4,
    max(CASE WHEN r.slot = 4 THEN r.y END) AS y_4,
    max(CASE WHEN r.slot = 4 THEN r.z END) AS z_4,
    max(CASE WHEN r.slot = 5 THEN r.atom END) AS atom_5,
    max(CASE WHEN r.slot = 5 THEN r.x END) AS x_5,
    max(CASE WHEN r.slot = 5 THEN r.y END) AS y_5,
    max(CASE WHEN r.slot = 5 THEN r.z END) AS z_5,
    max(CASE WHEN r.slot = 6 THEN r.atom END) AS atom_6,
    max(CASE WHEN r.slot = 6 THEN r.x END) AS x_6,
    max(CASE WHEN r.slot = 6 THEN r.y END) AS y_6,
    max(CASE WHEN r.slot = 6 THEN r.z END) AS z_6,
    max(CASE WHEN r.slot = 7 THEN r.atom END) AS atom_7,
    max(CASE WHEN r.slot = 7 THEN r.x END) AS x_7,
    max(CASE WHEN r.slot = 7 THEN r.y END) AS y_7,
    max(CASE WHEN r.slot = 7 THEN r.z END) AS z_7,
    max(CASE WHEN r.slot = 8 THEN r.atom END) AS atom_8,
    max(CASE WHEN r.slot = 8 THEN r.x END) AS x_8,
    max(CASE WHEN r.slot = 8 THEN r.y END) AS y_8,
    max(CASE WHEN r.slot = 8 THEN r.z END) AS z_8,
    max(CASE WHEN r.slot = 9 THEN r.atom END) AS atom_9,
    max(CASE WHEN r.slot = 9 THEN r.x END) AS x_9,
    max(CASE WHEN r.slot = 9 THEN r.y END) AS y_9,
    max(CASE WHEN r.slot = 9 THEN r.z END) AS z_9
  FROM ends e JOIN ranked r ON r.id = e.id
  GROUP BY e.id, e.split, e.type, e.width, e.scalar_coupling_constant,
    e.x_0, e.y_0, e.z_0, e.x_1, e.y_1, e.z_1
),
features AS (
  SELECT id, split, type,
  (CASE WHEN 2 < width THEN coalesce(atom_2, 0) END)::INTEGER AS atom_2,
  (CASE WHEN 3 < width THEN coalesce(atom_3, 0) END)::INTEGER AS atom_3,
  (CASE WHEN 4 < width THEN coalesce(atom_4, 0) END)::INTEGER AS atom_4,
  (CASE WHEN 5 < width THEN coalesce(atom_5, 0) END)::INTEGER AS atom_5,
  (CASE WHEN 6 < width THEN coalesce(atom_6, 0) END)::INTEGER AS atom_6,
  (CASE WHEN 7 < width THEN coalesce(atom_7, 0) END)::INTEGER AS atom_7,
  (CASE WHEN 8 < width THEN coalesce(atom_8, 0) END)::INTEGER AS atom_8,
  (CASE WHEN 9 < width THEN coalesce(atom_9, 0) END)::INTEGER AS atom_9,
  CASE WHEN 1 < width THEN coalesce(sqrt((x_1::DOUBLE - x_0::DOUBLE) * (x_1::DOUBLE - x_0::DOUBLE) + (y_1::DOUBLE - y_0::DOUBLE) * (y_1::DOUBLE - y_0::DOUBLE) + (z_1::DOUBLE - z_0::DOUBLE) * (z_1::DOUBLE - z_0::DOUBLE)), 0) END AS d_1_0,
  CASE WHEN 2 < width THEN coalesce(sqrt((x_2::DOUBLE - x_0::DOUBLE) * (x_2::DOUBLE - x_0::DOUBLE) + (y_2::DOUBLE - y_0::DOUBLE) * (y_2::DOUBLE - y_0::DOUBLE) + (z_2::DOUBLE - z_0::DOUBLE) * (z_2::DOUBLE - z_0::DOUBLE)), 0) END AS d_2_0,
  CASE WHEN 2 < width THEN coalesce(sqrt((x_2::DOUBLE - x_1::DOUBLE) * (x_2::DOUBLE - x_1::DOUBLE) + (y_2::DOUBLE - y_1::DOUBLE) * (y_2::DOUBLE - y_1::DOUBLE) + (z_2::DOUBLE - z_1::DOUBLE) * (z_2::DOUBLE - z_1::DOUBLE)), 0) END AS d_2_1,
  CASE WHEN 3 < width THEN coalesce(sqrt((x_3::DOUBLE - x_0::DOUBLE) * (x_3::DOUBLE - x_0::DOUBLE) + (y_3::DOUBLE - y_0::DOUBLE) * (y_3::DOUBLE - y_0::DOUBLE) + (z_3::DOUBLE - z_0::DOUBLE) * (z_3::DOUBLE - z_0::DOUBLE)), 0) END AS d_3_0,
  CASE WHEN 3 < width THEN coalesce(sqrt((x_3::DOUBLE - x_1::DOUBLE) * (x_3::DOUBLE - x_1::DOUBLE) + (y_3::DOUBLE - y_1::DOUBLE) * (y_3::DOUBLE - y_1::DOUBLE) + (z_3::DOUBLE - z_1::DOUBLE) * (z_3::DOUBLE - z_1::DOUBLE)), 0) END AS d_3_1,
  CASE WHEN 3 < width THEN coalesce(sqrt((x_3::DOUBLE - x_2::DOUBLE) * (x_3::DOUBLE - x_2::DOUBLE) + (y_3::DOUBLE - y_2::DOUBLE) * (y_3::DOUBLE - y_2::DOUBLE) + (z_3::DOUBLE - z_2::DOUBLE) * (z_3::DOUBLE - z_2::DOUBLE)), 0) END AS d_3_2,
  CASE WHEN 4 < width THEN coalesce(sqrt((x_4::DOUBLE - x_0::DOUBLE) * (x_4::DOUBLE - x_0::DOUBLE) + (y_4::DOUBLE - y_0::DOUBLE) * (y_4::DOUBLE - y_0::DOUBLE) + (z_4::DOUBLE - z_0::DOUBLE) * (z_4::DOUBLE - z_0::DOUBLE)), 0) END AS d_4_0,
  CASE WHEN 4 < width THEN coalesce(sqrt((x_4::DOUBLE - x_1::DOUBLE) * (x_4::DOUBLE - x_1::DOUBLE) + (y_4::DOUBLE - y_1::DOUBLE) * (y_4::DOUBLE - y_1::DOUBLE) + (z_4::DOUBLE - z_1::DOUBLE) * (z_4::DOUBLE - z_1::DOUBLE)), 0) END AS d_4_1,
  CASE WHEN 4 < width THEN coalesce(sqrt((x_4::DOUBLE - x_2::DOUBLE) * (x_4::DOUBLE - x_2::DOUBLE) + (y_4::DOUBLE - y_2::DOUBLE) * (y_4::DOUBLE - y_2::DOUBLE) + (z_4::DOUBLE - z_2::DOUBLE) * (z_4::DOUBLE - z_2::DOUBLE)), 0) END AS d_4_2,
  CASE WHEN 4 < width THEN coalesce(sqrt((x_4::DOUBLE - x_3::DOUBLE) * (x_4::DOUBLE - x_3::DOUBLE) + (y_4::DOUBLE - y_3::DOUBLE) * (y_4::DOUBLE - y_3::DOUBLE) + (z_4::DOUBLE - z_3::DOUBLE) * (z_4::DOUBLE - z_3::DOUBLE)), 0) END AS d_4_3,
  CASE WHEN 5 < width THEN coalesce(sqrt((x_5::DOUBLE - x_0::DOUBLE) * (x_5::DOUBLE - x_0::DOUBLE) + (y_5::DOUBLE - y_0::DOUBLE) * (y_5::DOUBLE - y_0::DOUBLE) + (z_5::DOUBLE - z_0::DOUBLE) * (z_5::DOUBLE - z_0::DOUBLE)), 0) END AS d_5_0,
  CASE WHEN 5 < width THEN coalesce(sqrt((x_5::DOUBLE - x_1::DOUBLE) * (x_5::DOUBLE - x_1::DOUBLE) + (y_5::DOUBLE - y_1::DOUBLE) * (y_5::DOUBLE - y_1::DOUBLE) + (z_5::DOUBLE - z_1::DOUBLE) * (z_5::DOUBLE - z_1::DOUBLE)), 0) END AS d_5_1,
  CASE WHEN 5 < width THEN coalesce(sqrt((x_5::DOUBLE - x_2::DOUBLE) * (x_5::DOUBLE - x_2::DOUBLE) + (y_5::DOUBLE - y_2::DOUBLE) * (y_5::DOUBLE - y_2::DOUBLE) + (z_5::DOUBLE - z_2::DOUBLE) * (z_5::DOUBLE - z_2::DOUBLE)), 0) END AS d_5_2,
  CASE WHEN 5 < width THEN coalesce(sqrt((x_5::DOUBLE - x_3::DOUBLE) * (x_5::DOUBLE - x_3::DOUBLE) + (y_5::DOUBLE - y_3::DOUBLE) * (y_5::DOUBLE - y_3::DOUBLE) + (z_5::DOUBLE - z_3::DOUBLE) * (z_5::DOUBLE - z_3::DOUBLE)), 0) END AS d_5_3,
  CASE WHEN 6 < width THEN coalesce(sqrt((x_6::DOUBLE - x_0::DOUBLE) * (x_6::DOUBLE - x_0::DOUBLE) + (y_6::DOUBLE - y_0::DOUBLE) * (y_6::DOUBLE - y_0::DOUBLE) + (z_6::DOUBLE - z_0::DOUBLE) * (z_6::DOUBLE - z_0::DOUBLE)), 0) END AS d_6_0,
  CASE WHEN 6 < width THEN coalesce(sqrt((x_6::DOUBLE - x_1::DOUBLE) * (x_6::DOUBLE - x_1::DOUBLE) + (y_6::DOUBLE - y_1::DOUBLE) * (y_6::DOUBLE - y_1::DOUBLE) + (z_6::DOUBLE - z_1::DOUBLE) * (z_6::DOUBLE - z_1::DOUBLE)), 0) END AS d_6_1,
  CASE WHEN 6 < width THEN coalesce(sqrt((x_6::DOUBLE - x_2::DOUBLE) * (x_6::DOUBLE - x_2::DOUBLE) + (y_6::DOUBLE - y_2::DOUBLE) * (y_6::DOUBLE - y_2::DOUBLE) + (z_6::DOUBLE - z_2::DOUBLE) * (z_6::DOUBLE - z_2::DOUBLE)), 0) END AS d_6_2,
  CASE WHEN 6 < width THEN coalesce(sqrt((x_6::DOUBLE - x_3::DOUBLE) * (x_6::DOUBLE - x_3::DOUBLE) + (y_6::DOUBLE - y_3::DOUBLE) * (y_6::DOUBLE - y_3::DOUBLE) + (z_6::DOUBLE - z_3::DOUBLE) * (z_6::DOUBLE - z_3::DOUBLE)), 0) END AS d_6_3,
  CASE WHEN 7 < width THEN coalesce(sqrt((x_7::DOUBLE - x_0::DOUBLE) * (x_7::DOUBLE - x_0::DOUBLE) + (y_7::DOUBLE - y_0::DOUBLE) * (y_7::DOUBLE - y_0::DOUBLE) + (z_7::DOUBLE - z_0::DOUBLE) * (z_7::DOUBLE - z_0::DOUBLE)), 0) END AS d_7_0,
  CASE WHEN 7 < width THEN coalesce(sqrt((x_7::DOUBLE - x_1::DOUBLE) * (x_7::DOUBLE - x_1::DOUBLE) + (y_7::DOUBLE - y_1::DOUBLE) * (y_7::DOUBLE - y_1::DOUBLE) + (z_7::DOUBLE - z_1::DOUBLE) * (z_7::DOUBLE - z_1::DOUBLE)), 0) END AS d_7_1,
  CASE WHEN 7 < width THEN coalesce(sqrt((x_7::DOUBLE - x_2::DOUBLE) * (x_7::DOUBLE - x_2::DOUBLE) + (y_7::DOUBLE - y_2::DOUBLE) * (y_7::DOUBLE - y_2::DOUBLE) + (z_7::DOUBLE - z_2::DOUBLE) * (z_7::DOUBLE - z_2::DOUBLE)), 0) END AS d_7_2,
  CASE WHEN 7 < width THEN coalesce(sqrt((x_7::DOUBLE - x_3::DOUBLE) * (x_7::DOUBLE - x_3::DOUBLE) + (y_7::DOUBLE - y_3::DOUBLE) * (y_7::DOUBLE - y_3::DOUBLE) + (z_7::DOUBLE - z_3::DOUBLE) * (z_7::DOUBLE - z_3::DOUBLE)), 0) END AS d_7_3,
  CASE WHEN 8 < width THEN coalesce(sqrt((x_8::DOUBLE - x_0::DOUBLE) * (x_8::DOUBLE - x_0::DOUBLE) + (y_8::DOUBLE - y_0::DOUBLE) * (y_8::DOUBLE - y_0::DOUBLE) + (z_8::DOUBLE - z_0::DOUBLE) * (z_8::DOUBLE - z_0::DOUBLE)), 0) END AS d_8_0,
  CASE WHEN 8 < width THEN coalesce(sqrt((x_8::DOUBLE - x_1::DOUBLE) * (x_8::DOUBLE - x_1::DOUBLE) + (y_8::DOUBLE - y_1::DOUBLE) * (y_8::DOUBLE - y_1::DOUBLE) + (z_8::DOUBLE - z_1::DOUBLE) * (z_8::DOUBLE - z_1::DOUBLE)), 0) END AS d_8_1,
  CASE WHEN 8 < width THEN coalesce(sqrt((x_8::DOUBLE - x_2::DOUBLE) * (x_8::DOUBLE - x_2::DOUBLE) + (y_8::DOUBLE - y_2::DOUBLE) * (y_8::DOUBLE - y_2::DOUBLE) + (z_8::DOUBLE - z_2::DOUBLE) * (z_8::DOUBLE - z_2::DOUBLE)), 0) END AS d_8_2,
  CASE WHEN 8 < width THEN coalesce(sqrt((x_8::DOUBLE - x_3::DOUBLE) * (x_8::DOUBLE - x_3::DOUBLE) + (y_8::DOUBLE - y_3::DOUBLE) * (y_8::DOUBLE - y_3::DOUBLE) + (z_8::DOUBLE - z_3::DOUBLE) * (z_8::DOUBLE - z_3::DOUBLE)), 0) END AS d_8_3,
  CASE WHEN 9 < width THEN coalesce(sqrt((x_9::DOUBLE - x_0::DOUBLE) * (x_9::DOUBLE - x_0::DOUBLE) + (y_9::DOUBLE - y_0::DOUBLE) * (y_9::DOUBLE - y_0::DOUBLE) + (z_9::DOUBLE - z_0::DOUBLE) * (z_9::DOUBLE - z_0::DOUBLE)), 0) END AS d_9_0,
  CASE WHEN 9 < width THEN coalesce(sqrt((x_9::DOUBLE - x_1::DOUBLE) * (x_9::DOUBLE - x_1::DOUBLE) + (y_9::DOUBLE - y_1::DOUBLE) * (y_9::DOUBLE - y_1::DOUBLE) + (z_9::DOUBLE - z_1::DOUBLE) * (z_9::DOUBLE - z_1::DOUBLE)), 0) END AS d_9_1,
  CASE WHEN 9 < width THEN coalesce(sqrt((x_9::DOUBLE - x_2::DOUBLE) * (x_9::DOUBLE - x_2::DOUBLE) + (y_9::DOUBLE - y_2::DOUBLE) * (y_9::DOUBLE - y_2::DOUBLE) + (z_9::DOUBLE - z_2::DOUBLE) * (z_9::DOUBLE - z_2::DOUBLE)), 0) END AS d_9_2,
  CASE WHEN 9 < width THEN coalesce(sqrt((x_9::DOUBLE - x_3::DOUBLE) * (x_9::DOUBLE - x_3::DOUBLE) + (y_9::DOUBLE - y_3::DOUBLE) * (y_9::DOUBLE - y_3::DOUBLE) + (z_9::DOUBLE - z_3::DOUBLE) * (z_9::DOUBLE - z_3::DOUBLE)), 0) END AS d_9_3,
  scalar_coupling_constant
  FROM wide
)
SELECT * FROM features
