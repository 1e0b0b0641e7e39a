SELECT row_no, trimmed AS department, year, yield, area, production,
       coalesce(app_key, '') AS dep_norm, d.name AS department_geo
FROM {harvest_reports} h
LEFT JOIN {name_keys} k ON k.name = h.department
LEFT JOIN {region_dictionary} d ON d.dep_norm = coalesce(app_key, '')
WHERE year IS NOT NULL
