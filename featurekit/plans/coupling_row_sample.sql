-- Exactly 1,000 training pairs with the smallest seeded hash (seed 42).
WITH raw AS (SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type, scalar_coupling_constant FROM coupling_train)
SELECT id, molecule_name, atom_index_0, atom_index_1, type, scalar_coupling_constant
FROM raw ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT, id LIMIT 1000
