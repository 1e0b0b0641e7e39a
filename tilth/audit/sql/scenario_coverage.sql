SELECT coalesce(c.scenario, 'All') AS scenario, grouping(c.scenario) = 1 AS is_total, count(*) AS n_rows,
       min(year) AS first_year, max(year) AS last_year, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT nom_dep) AS n_departments, count(DISTINCT metric) AS n_metrics
FROM climate_readings c
GROUP BY ROLLUP (c.scenario)
HAVING is_total OR c.scenario IS NOT NULL
