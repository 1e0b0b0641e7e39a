SELECT year, count(department) AS total_depts, count(*) - count(yield) AS yield_missing,
       count(*) - count(area) AS area_missing, count(*) - count(production) AS prod_missing,
       round_even(1000 * yield_missing / nullif(total_depts, 0), 0) / 10 AS yield_miss_pct
FROM {harvest_reports}
WHERE year IS NOT NULL
GROUP BY year
