WITH points AS (
    SELECT category, coalesce(discount, 0)::DOUBLE AS x, quantity::DOUBLE AS y
    FROM catalog_lines
    WHERE quantity > 0
)
SELECT category, count(*) AS n_lines,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY category
