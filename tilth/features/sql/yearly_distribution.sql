SELECT scenario, code_dep, nom_dep, year, metric,
       count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.95) AS p95,
       max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM climate_readings)
WHERE COLUMNS(['scenario', 'code_dep', 'nom_dep', 'year', 'metric']) IS NOT NULL
GROUP BY ALL
