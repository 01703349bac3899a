-- 20-bin histogram of age after filling missing ages with the mean.
WITH vals AS (SELECT 0 AS s, coalesce(Age, (SELECT avg(Age) FROM passenger_train)) AS v FROM passenger_train),
bounds AS (SELECT s, min(v) AS mn, max(v) AS mx FROM vals GROUP BY s),
guessed AS (
  SELECT v.s, v.v, b.mn, b.mx,
    CASE WHEN b.mx > b.mn THEN least(floor((v.v - b.mn) * 20 / (b.mx - b.mn)), 19) ELSE 0 END::INTEGER AS g
  FROM vals v JOIN bounds b USING (s)
),
placed AS (
  SELECT s,
    CASE WHEN g < 19 AND v >= mn + (mx - mn) * (g + 1) / 20 THEN g + 1
         WHEN g > 0 AND v < mn + (mx - mn) * g / 20 THEN g - 1
         ELSE g END AS bin
  FROM guessed
),
counts AS (SELECT s, bin, count(*) AS n FROM placed GROUP BY s, bin),
grid AS (SELECT s, mn, mx, range::INTEGER AS bin FROM bounds, range(0, 20))
SELECT g.bin, g.mn + (g.mx - g.mn) * g.bin / 20 AS lo,
  g.mn + (g.mx - g.mn) * (g.bin + 1) / 20 AS hi, coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON c.s = g.s AND c.bin = g.bin
