SELECT nom_dep, year,
       avg(value) FILTER (is_temp AND growing) AS temp_growing,
       avg(value) FILTER (is_temp AND winter) AS temp_winter,
       coalesce(sum(value) FILTER (is_rain AND growing), 0) AS precip_growing,
       coalesce(sum(value) FILTER (is_rain AND winter), 0) AS precip_winter
FROM (
    SELECT nom_dep, year,
           CASE WHEN metric = 'precipitation' AND value < 0 THEN 0 ELSE value END AS value,
           metric LIKE '%temperature%' AS is_temp, metric LIKE '%precip%' AS is_rain,
           month(time) BETWEEN 3 AND 7 AS growing, month(time) IN (1, 2, 10, 11, 12) AS winter
    FROM {past_readings}
    WHERE nom_dep IS NOT NULL AND year IS NOT NULL
)
GROUP BY ALL
HAVING bool_or(is_temp AND growing) AND bool_or(is_temp AND winter)
   AND bool_or(is_rain AND growing) AND bool_or(is_rain AND winter)
