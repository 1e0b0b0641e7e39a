SELECT scenario, metric, count(*) AS n_rows,
       count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
       count(*) FILTER (isinf(value)) AS n_infinite, count(*) FILTER (value < 0) AS n_negative,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, max(time) AS last_time
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM climate_readings)
WHERE scenario IS NOT NULL AND metric IS NOT NULL
GROUP BY ALL
