SELECT * REPLACE (CASE WHEN precip < 0 THEN 0 ELSE precip END AS precip)
FROM (
    SELECT scenario, nom_dep, code_dep, year, time,
           avg(value) FILTER (metric = 'precipitation') AS precip,
           avg(value) FILTER (metric = 'daily_maximum_near_surface_air_temperature') AS temp_max,
           avg(value) FILTER (metric = 'near_surface_air_temperature') AS temp_mean,
           CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'unchanged' END AS status
    FROM (
        SELECT *, false AS late FROM climate_readings
        UNION ALL BY NAME
        SELECT * EXCLUDE (delivery_no), true AS late FROM climate_late
    )
    WHERE NOT isnan(value) AND COLUMNS(*) IS NOT NULL
      AND metric IN ('precipitation', 'daily_maximum_near_surface_air_temperature', 'near_surface_air_temperature')
    GROUP BY ALL
)
