SELECT CASE WHEN regexp_full_match(code_dep, '0*[0-3]?[0-9]') THEN 'North/Center' ELSE 'South' END AS zone,
       count(*) AS n_rows, avg(yield) AS mean_yield,
       avg(daily_maximum_near_surface_air_temperature_mean - 273.15) AS mean_temp_c
FROM {exploration_table}
LEFT JOIN (SELECT DISTINCT nom_dep, code_dep FROM {past_readings} WHERE code_dep IS NOT NULL) USING (nom_dep)
WHERE complete
GROUP BY ALL
