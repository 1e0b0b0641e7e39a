SELECT CASE WHEN department IS NOT NULL AND NOT known_department THEN 'dept_not_in_climate'
            WHEN NOT known_year THEN 'year_not_in_climate'
            ELSE 'unknown' END AS reason,
       count(*) AS n_rows, count(*) FILTER (NOT has_temp_mean) AS no_temp_mean,
       count(*) FILTER (NOT has_temp_max) AS no_temp_max, count(*) FILTER (NOT has_precip) AS no_precip
FROM {harvest_climate_flags}
WHERE NOT has_climate
GROUP BY ALL
