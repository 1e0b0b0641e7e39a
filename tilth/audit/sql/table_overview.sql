SELECT 'harvests' AS table_name, count(*) AS n_rows, 5 AS n_columns,
       count(*) - count(DISTINCT (department, year, yield, area, production)) AS duplicate_rows,
       count(*) FILTER (department IS NULL OR year + yield + area + production IS NULL) AS rows_any_missing,
       count(*) FILTER (coalesce(yield, area, production) IS NULL) AS rows_all_measures_missing
FROM {harvest_reports}
UNION ALL
SELECT 'climate_readings', count(*), 7,
       count(*) - count(DISTINCT (scenario, nom_dep, code_dep, time, year, metric, value)),
       count(*) FILTER ((scenario || nom_dep || code_dep || metric) IS NULL OR time IS NULL OR year + value IS NULL),
       count(*) - count(value)
FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM climate_readings)
