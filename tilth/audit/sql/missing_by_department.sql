SELECT *, coalesce(yield_miss_pct > 20, false) AS high_missing,
       yield_missing = total_years AS always_missing, yield_missing = 0 AS never_missing,
       CASE WHEN row_number() OVER worst <= 30 THEN row_number() OVER worst END::INT AS worst_place
FROM (
    SELECT department AS nom_dep, count(year) AS total_years, count(*) - count(yield) AS yield_missing,
           count(*) - count(area) AS area_missing, count(*) - count(production) AS prod_missing,
           avg(yield) AS yield_mean, avg(area) AS area_mean,
           round_even(1000 * yield_missing / nullif(total_years, 0), 0) / 10 AS yield_miss_pct
    FROM {harvest_reports}
    WHERE department IS NOT NULL
    GROUP BY department
)
WINDOW worst AS (ORDER BY yield_missing DESC, nom_dep)
