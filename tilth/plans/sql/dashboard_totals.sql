WITH reports AS (
    SELECT row_no, nullif(department, '') AS department, year, department_geo,
           CASE WHEN isfinite(yield) THEN yield END AS yield,
           CASE WHEN isfinite(area) THEN area END AS area,
           CASE WHEN isfinite(production) THEN production END AS production
    FROM {history_dashboard}
), baseline AS (
    SELECT department, arg_min(area, row_no) AS first_area
    FROM reports WHERE year = 2014 AND area IS NOT NULL GROUP BY department
), together AS (
    SELECT 'historical' AS series, year, department_geo, yield, area, production FROM reports
    UNION ALL
    SELECT scenario, year, department_geo, yield_pred, first_area * pow(0.985, year - 2014) AS grown, yield_pred * grown
    FROM {projection_dashboard} LEFT JOIN baseline USING (department)
    WHERE scenario IN ('scenario_126', 'scenario_245', 'scenario_585') AND department <> '' AND isfinite(yield_pred)
)
SELECT series, year, count(*) AS n_rows, coalesce(sum(area), 0) AS total_area,
       coalesce(sum(production), 0) AS total_production,
       coalesce(sum(yield * area) FILTER (weighs), 0) / greatest(coalesce(sum(area) FILTER (weighs), 0), 1e-9) AS weighted_yield,
       count(yield) FILTER (on_map) AS n_map_yield, count(area) FILTER (on_map) AS n_map_area,
       count(production) FILTER (on_map) AS n_map_production
FROM (SELECT *, department_geo IS NOT NULL AS on_map, on_map OR series = 'historical' AS weighs FROM together)
GROUP BY series, year
