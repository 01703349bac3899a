-- 50-bin histograms of sale price and of its log.
WITH vals AS (SELECT 'price' AS scale, SalePrice::DOUBLE AS v FROM house_train WHERE SalePrice IS NOT NULL UNION ALL SELECT 'log' AS scale, ln(SalePrice::DOUBLE) AS v FROM house_train WHERE SalePrice > 0),
bounds AS (SELECT scale, min(v) AS mn, max(v) AS mx FROM vals GROUP BY scale),
guessed AS (
  SELECT v.scale, v.v, b.mn, b.mx,
    CASE WHEN b.mx > b.mn THEN least(floor((v.v - b.mn) * 50 / (b.mx - b.mn)), 49) ELSE 0 END::INTEGER AS g
  FROM vals v JOIN bounds b USING (scale)
),
placed AS (
  SELECT scale,
    CASE WHEN g < 49 AND v >= mn + (mx - mn) * (g + 1) / 50 THEN g + 1
         WHEN g > 0 AND v < mn + (mx - mn) * g / 50 THEN g - 1
         ELSE g END AS bin
  FROM guessed
),
counts AS (SELECT scale, bin, count(*) AS n FROM placed GROUP BY scale, bin),
grid AS (SELECT scale, mn, mx, range::INTEGER AS bin FROM bounds, range(0, 50))
SELECT g.scale, g.bin, g.mn + (g.mx - g.mn) * g.bin / 50 AS lo,
  g.mn + (g.mx - g.mn) * (g.bin + 1) / 50 AS hi, coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON c.scale = g.scale AND c.bin = g.bin
