SELECT scenario, scenario || '_predictions.csv' AS file_name, count(loaded) AS n_written,
       count(*) FILTER (loaded) AS n_loaded, count(DISTINCT trimmed) FILTER (loaded) AS n_departments,
       any_value(impact_usd) AS impact_usd, any_value(extra_land_ha) AS extra_land_ha
FROM (VALUES ('scenario_126'), ('scenario_245'), ('scenario_585')) published(scenario)
LEFT JOIN (
    SELECT scenario, regexp_replace(nom_dep, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed,
           coalesce(trimmed <> '' AND year IS NOT NULL AND isfinite(predicted_yield), false) AS loaded
    FROM forecasts
) USING (scenario)
LEFT JOIN (SELECT scenario, impact_usd, extra_land_ha FROM {impact_report}) USING (scenario)
GROUP BY scenario
