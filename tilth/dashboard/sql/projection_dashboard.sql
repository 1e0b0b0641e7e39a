SELECT scenario, department, year, predicted_yield AS yield_pred, app_key AS dep_norm,
       d.name AS department_geo, area_baseline, area_baseline * pow(1.02, year - 2014) AS area_adj,
       yield_pred * area_adj AS production_pred
FROM (SELECT *, regexp_replace(nom_dep, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS department FROM forecasts)
JOIN {name_keys} k ON k.name = nom_dep
LEFT JOIN {region_dictionary} d ON d.dep_norm = app_key
LEFT JOIN {baseline_area} USING (department)
WHERE year IS NOT NULL AND NOT isnan(predicted_yield)
