-- Count, distinct names, most frequent name and its frequency over test pairs.
WITH names AS (SELECT molecule_name, count(*) AS n FROM coupling_test
               WHERE molecule_name IS NOT NULL GROUP BY molecule_name)
SELECT sum(n)::BIGINT AS count, count(*)::BIGINT AS unique,
  arg_min(molecule_name, (-n, molecule_name)) AS top, max(n)::BIGINT AS freq
FROM names
