SELECT app_key AS dep_norm, arg_max(name, feature_no) AS name,
       count(*) AS n_features, count(new_name) AS n_collisions
FROM {region_table}
JOIN {name_keys} USING (name)
LEFT JOIN {region_collisions} USING (feature_no)
GROUP BY app_key
