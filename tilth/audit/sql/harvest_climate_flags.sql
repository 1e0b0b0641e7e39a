-- Each harvest row, with what historical climate knows about its department and year.
SELECT h.*,
       list_contains(metrics, 'near_surface_air_temperature') IS TRUE AS has_temp_mean,
       list_contains(metrics, 'daily_maximum_near_surface_air_temperature') IS TRUE AS has_temp_max,
       list_contains(metrics, 'precipitation') IS TRUE AS has_precip,
       has_temp_mean AND has_temp_max AND has_precip AS has_climate,
       (h.trimmed IN (SELECT p.trimmed FROM {past_readings} p)) IS TRUE AS known_department,
       (h.year IN (SELECT p.year FROM {past_readings} p)) IS TRUE AS known_year
FROM {harvest_reports} h
LEFT JOIN (
    SELECT nom_dep, year, list(DISTINCT metric) AS metrics
    FROM {past_readings}
    WHERE value IS NOT NULL
    GROUP BY ALL
) c ON c.nom_dep = h.department AND c.year = h.year
