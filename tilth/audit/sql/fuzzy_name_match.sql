WITH keyed AS (
    SELECT *, regexp_replace(spaced, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS key
    FROM (SELECT *, regexp_replace(lower(nom_dep), '[-_'']', ' ', 'g') AS spaced FROM {reconcile_departments})
    WHERE key <> ''
)
SELECT y.nom_dep AS yield_name, c.nom_dep AS climate_name,
       CASE WHEN y.key = c.key THEN 'match' ELSE 'similar' END AS kind
FROM keyed y
JOIN keyed c ON contains(y.key, c.key) OR contains(c.key, y.key)
WHERE NOT y.in_climate AND c.in_climate
QUALIFY y.key = c.key OR NOT bool_or(y.key = c.key) OVER (PARTITION BY y.nom_dep)
