-- Missing count and percentage per column of the coupling and atom tables.
SELECT 'coupling_train' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_train' AS table_name, 'molecule_name' AS column_name, count(*) FILTER (WHERE molecule_name IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE molecule_name IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_train' AS table_name, 'atom_index_0' AS column_name, count(*) FILTER (WHERE atom_index_0 IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom_index_0 IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_train' AS table_name, 'atom_index_1' AS column_name, count(*) FILTER (WHERE atom_index_1 IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom_index_1 IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_train' AS table_name, 'type' AS column_name, count(*) FILTER (WHERE type IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE type IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_train' AS table_name, 'scalar_coupling_constant' AS column_name, count(*) FILTER (WHERE scalar_coupling_constant IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE scalar_coupling_constant IS NULL) / count(*) AS percent FROM coupling_train
UNION ALL
SELECT 'coupling_test' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS percent FROM coupling_test
UNION ALL
SELECT 'coupling_test' AS table_name, 'molecule_name' AS column_name, count(*) FILTER (WHERE molecule_name IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE molecule_name IS NULL) / count(*) AS percent FROM coupling_test
UNION ALL
SELECT 'coupling_test' AS table_name, 'atom_index_0' AS column_name, count(*) FILTER (WHERE atom_index_0 IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom_index_0 IS NULL) / count(*) AS percent FROM coupling_test
UNION ALL
SELECT 'coupling_test' AS table_name, 'atom_index_1' AS column_name, count(*) FILTER (WHERE atom_index_1 IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom_index_1 IS NULL) / count(*) AS percent FROM coupling_test
UNION ALL
SELECT 'coupling_test' AS table_name, 'type' AS column_name, count(*) FILTER (WHERE type IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE type IS NULL) / count(*) AS percent FROM coupling_test
UNION ALL
SELECT 'atom_structures' AS table_name, 'molecule_name' AS column_name, count(*) FILTER (WHERE molecule_name IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE molecule_name IS NULL) / count(*) AS percent FROM atom_structures
UNION ALL
SELECT 'atom_structures' AS table_name, 'atom_index' AS column_name, count(*) FILTER (WHERE atom_index IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom_index IS NULL) / count(*) AS percent FROM atom_structures
UNION ALL
SELECT 'atom_structures' AS table_name, 'atom' AS column_name, count(*) FILTER (WHERE atom IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE atom IS NULL) / count(*) AS percent FROM atom_structures
UNION ALL
SELECT 'atom_structures' AS table_name, 'x' AS column_name, count(*) FILTER (WHERE x IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE x IS NULL) / count(*) AS percent FROM atom_structures
UNION ALL
SELECT 'atom_structures' AS table_name, 'y' AS column_name, count(*) FILTER (WHERE y IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE y IS NULL) / count(*) AS percent FROM atom_structures
UNION ALL
SELECT 'atom_structures' AS table_name, 'z' AS column_name, count(*) FILTER (WHERE z IS NULL)::BIGINT AS missing, 100.0 * count(*) FILTER (WHERE z IS NULL) / count(*) AS percent FROM atom_structures
