-- Usable coupling pairs: known type, both endpoint atoms present, a label for training pairs.
WITH atoms AS (SELECT DISTINCT molecule_name, atom_index FROM atom_structures),
pairs AS (
  SELECT DISTINCT id, 'train' AS split, molecule_name, atom_index_0, atom_index_1, type,
    scalar_coupling_constant
  FROM coupling_train
  UNION ALL
  SELECT id, 'test' AS split, molecule_name, atom_index_0, atom_index_1, type,
    NULL::FLOAT AS scalar_coupling_constant
  FROM coupling_test
)
SELECT p.* FROM pairs p
WHERE p.type IN ('1JHC', '1JHN', '2JHC', '2JHH', '2JHN', '3JHC', '3JHH', '3JHN')
  AND EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_0)
  AND EXISTS (SELECT 1 FROM atoms a WHERE a.molecule_name = p.molecule_name AND a.atom_index = p.atom_index_1)
  AND (p.split = 'test' OR p.scalar_coupling_constant IS NOT NULL)
