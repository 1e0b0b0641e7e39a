SELECT trimmed AS nom_dep, year,
       avg(temp_mean) AS near_surface_air_temperature_mean,
       max(temp_mean) AS near_surface_air_temperature_max,
       avg(temp_max) AS daily_maximum_near_surface_air_temperature_mean,
       max(temp_max) AS daily_maximum_near_surface_air_temperature_max,
       avg(rain) AS precipitation_mean,
       max(rain) AS precipitation_max
FROM (
    SELECT trimmed, year,
           CASE WHEN metric = 'near_surface_air_temperature' THEN value END AS temp_mean,
           CASE WHEN metric = 'daily_maximum_near_surface_air_temperature' THEN value END AS temp_max,
           CASE WHEN metric = 'precipitation' THEN greatest(value, 0) END AS rain
    FROM {past_readings}
    WHERE nom_dep IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
)
WHERE coalesce(temp_mean, temp_max, rain) IS NOT NULL
GROUP BY ALL
