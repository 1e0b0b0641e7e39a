SELECT app_key AS dep_norm, feature_no,
       lag(name) OVER (PARTITION BY app_key ORDER BY feature_no) AS previous_name, name AS new_name
FROM {region_table}
JOIN {name_keys} USING (name)
QUALIFY previous_name <> new_name
