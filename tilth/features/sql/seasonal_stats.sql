SELECT scenario, nom_dep, year,
       max(temp_mean) FILTER (growing) AS temp_max_growing,
       max(temp_mean) FILTER (NOT growing) AS temp_max_non_growing,
       avg(temp_mean) FILTER (growing) AS temp_mean_growing,
       avg(temp_mean) FILTER (NOT growing) AS temp_mean_non_growing,
       min(temp_mean) FILTER (growing) AS temp_min_growing,
       min(temp_mean) FILTER (NOT growing) AS temp_min_non_growing,
       stddev_samp(temp_mean) FILTER (growing) AS temp_std_growing,
       stddev_samp(temp_mean) FILTER (NOT growing) AS temp_std_non_growing,
       sum(coalesce(precip, 0)) FILTER (growing) AS total_precip_growing,
       sum(coalesce(precip, 0)) FILTER (NOT growing) AS total_precip_non_growing
FROM (SELECT *, month(time) BETWEEN 3 AND 7 AS growing FROM {silver_climate})
GROUP BY ALL
