-- Atoms and molecules per normalised element symbol.
WITH atoms AS (
  SELECT DISTINCT ON (molecule_name, atom_index) molecule_name, atom_index,
    upper(trim(atom)) AS symbol, (CASE upper(trim(atom)) WHEN 'H' THEN 1 WHEN 'C' THEN 6 WHEN 'N' THEN 7 WHEN 'O' THEN 8 WHEN 'F' THEN 9 ELSE 0 END)::INTEGER AS atom
  FROM atom_structures
)
SELECT symbol, min(atom) AS atom, count(*)::BIGINT AS atoms,
  count(DISTINCT molecule_name)::BIGINT AS molecules
FROM atoms GROUP BY symbol
