-- Per coupling type, the atoms of molecules having a training pair of that type.
WITH atoms AS (
  SELECT DISTINCT ON (molecule_name, atom_index) molecule_name, atom_index,
    upper(trim(atom)) AS symbol, (CASE upper(trim(atom)) WHEN 'H' THEN 1 WHEN 'C' THEN 6 WHEN 'N' THEN 7 WHEN 'O' THEN 8 WHEN 'F' THEN 9 ELSE 0 END)::INTEGER AS atom, x, y, z
  FROM atom_structures
),
typed AS (SELECT DISTINCT type, molecule_name FROM coupling_train)
SELECT t.type, a.molecule_name, a.atom_index, a.symbol, a.atom, a.x, a.y, a.z
FROM atoms a JOIN typed t ON t.molecule_name = a.molecule_name
