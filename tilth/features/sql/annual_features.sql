SELECT nom_dep, year(time)::INT AS year,
       avg(value) FILTER (is_temp) AS temp_mean,
       stddev_samp(value) FILTER (is_temp) AS temp_std,
       max(value) FILTER (is_temp) AS temp_max,
       avg(value) FILTER (is_temp AND growing) AS temp_growing_mean,
       max(value) FILTER (is_temp AND growing) AS temp_growing_max,
       sum(coalesce(value, 0)) FILTER (is_rain) AS precip_total,
       sum(coalesce(value, 0)) FILTER (is_rain AND growing) AS precip_growing_total
FROM (
    SELECT *, metric LIKE '%temperature%' AS is_temp, metric LIKE '%precip%' AS is_rain,
           month(time) BETWEEN 3 AND 7 AS growing
    FROM {past_readings}
)
WHERE nom_dep IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2
HAVING bool_or(is_temp)
