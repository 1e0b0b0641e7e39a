SELECT *, CASE WHEN diff_pct > 10 THEN 10 WHEN diff_pct > 5 THEN 5 WHEN diff_pct > 1 THEN 1 ELSE 0 END AS over_pct,
       CASE WHEN diff_pct > 5 AND row_number() OVER worst <= 20 THEN row_number() OVER worst END::INT AS worst_place
FROM (
    SELECT row_no, department, year, yield, production / area AS yield_computed,
           abs(yield - yield_computed) AS diff, 100 * diff / nullif(yield, 0) AS diff_pct
    FROM {harvest_reports}
    WHERE yield IS NOT NULL AND production IS NOT NULL AND area > 0
)
WINDOW worst AS (ORDER BY diff_pct DESC NULLS LAST, row_no)
