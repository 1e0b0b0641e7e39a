SELECT feature_no, name, production, yield, count(production) OVER () / count(*) OVER () AS coverage
FROM {region_table}
LEFT JOIN {name_keys} USING (name)
LEFT JOIN (
    SELECT map_key, avg(production) AS production, avg(yield) AS yield
    FROM {harvest_reports}
    JOIN {name_keys} ON name = department
    WHERE year = 2018
    GROUP BY map_key
) USING (map_key)
