SELECT * REPLACE (CASE WHEN precip < 0 THEN 0 ELSE precip END AS precip)
FROM (
    SELECT scenario, nom_dep, code_dep, year, time,
           avg(value) FILTER (metric = 'precipitation') AS precip,
           avg(value) FILTER (metric = 'daily_maximum_near_surface_air_temperature') AS temp_max,
           avg(value) FILTER (metric = 'near_surface_air_temperature') AS temp_mean
    FROM climate_readings
    WHERE NOT isnan(value) AND COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
WHERE coalesce(precip, temp_max, temp_mean) IS NOT NULL
