WITH readings AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM climate_readings),
counts AS (
    SELECT 'harvests' AS table_name, (SELECT count(*) FROM harvests) AS n_rows, *
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (trimmed, recovered_yield))) FROM {harvest_reports}) ON COLUMNS(*))
    UNION ALL
    SELECT 'climate_readings', (SELECT count(*) FROM readings), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM readings) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, n_rows, n_rows - value AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS pct_missing
FROM counts
