SELECT scenario, nom_dep, year,
       count(*) FILTER (temp_max < 273.15) AS freeze_days_count,
       count(*) FILTER (temp_max > 303.15) AS heat_days_count,
       count(*) FILTER (precip > 20) AS heavy_rain_days_count
FROM {silver_climate}
GROUP BY ALL
