SELECT trimmed AS nom_dep, 'yield_only' AS side, count(*) AS n_rows,
       100 * count(*) / (SELECT count(*) FROM harvests) AS pct_of_rows,
       count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
       count(yield) AS n_with_yield, avg(yield) AS mean_yield, avg(area) AS mean_area
FROM {harvest_reports}
WHERE trimmed IN (SELECT nom_dep FROM {reconcile_departments} WHERE NOT in_climate)
GROUP BY trimmed
UNION ALL
SELECT trimmed, 'climate_only', count(*), 100 * count(*) / (SELECT count(*) FROM {past_readings}),
       count(DISTINCT year), min(year), max(year), NULL, NULL, NULL
FROM {past_readings}
WHERE trimmed IN (SELECT r.nom_dep FROM {reconcile_departments} r WHERE NOT in_yield)
GROUP BY trimmed
