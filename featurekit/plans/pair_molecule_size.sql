-- Each pair with the number of distinct atoms of its molecule.
WITH pairs AS (
  SELECT DISTINCT id, 'train' AS split, molecule_name FROM coupling_train
  UNION ALL
  SELECT id, 'test' AS split, molecule_name FROM coupling_test
),
sizes AS (
  SELECT molecule_name, count(DISTINCT atom_index)::BIGINT AS n_atoms
  FROM atom_structures GROUP BY molecule_name
)
SELECT p.id, p.split, p.molecule_name, s.n_atoms FROM pairs p JOIN sizes s USING (molecule_name)
