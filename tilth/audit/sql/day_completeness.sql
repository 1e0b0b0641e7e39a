SELECT scenario, nom_dep, year, metric, count(*) AS n_days, count(*) < 365 AS incomplete
FROM climate_readings
WHERE COLUMNS(['scenario', 'nom_dep', 'year', 'metric']) IS NOT NULL
GROUP BY ALL
