-- Least-squares line of log sale price on living area.
WITH s AS (
  SELECT count(*)::BIGINT AS rows, regr_sxx(ln(SalePrice::DOUBLE), GrLivArea::DOUBLE) AS sxx,
    regr_syy(ln(SalePrice::DOUBLE), GrLivArea::DOUBLE) AS syy,
    regr_sxy(ln(SalePrice::DOUBLE), GrLivArea::DOUBLE) AS sxy,
    avg(GrLivArea::DOUBLE) AS mx, avg(ln(SalePrice::DOUBLE)) AS my
  FROM house_train
)
SELECT rows, my - (sxy / sxx) * mx AS intercept, sxy / sxx AS slope,
  1.0 - (syy - sxy * sxy / sxx) / syy AS r2, (syy - sxy * sxy / sxx) / rows AS mse
FROM s
