-- Exactly round(0.05 n) training pairs with the smallest seeded hash (seed 42).
WITH raw AS (SELECT DISTINCT id, molecule_name, atom_index_0, atom_index_1, type, scalar_coupling_constant FROM coupling_train),
ranked AS (SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT, id) AS rn, count(*) OVER () AS n FROM raw)
SELECT id, molecule_name, atom_index_0, atom_index_1, type, scalar_coupling_constant
FROM ranked WHERE rn <= round(0.05 * n)
