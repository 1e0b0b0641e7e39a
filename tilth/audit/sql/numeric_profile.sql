WITH numbers(table_name, column_name, x) AS (
    SELECT 'harvests', unnest(['year', 'yield', 'area', 'production']), unnest([year, yield, area, production])
    FROM (SELECT year, yield, area, production FROM harvests UNION ALL SELECT NULL, NULL, NULL, NULL)
    UNION ALL
    SELECT 'climate_readings', unnest(['year', 'value']), unnest([year, value])
    FROM (SELECT year, value FROM climate_readings UNION ALL SELECT NULL, NULL)
)
SELECT table_name, column_name,
       count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x) FROM numbers)
GROUP BY ALL
