-- The three keys of every department and region name. strip_accents stands in for NFKD, from
-- which it differs on compatibility characters such as ligatures.
WITH names AS (
    SELECT department AS name FROM harvests
    UNION SELECT nom_dep FROM climate_readings
    UNION SELECT nom_dep FROM forecasts
    UNION SELECT name FROM {region_table}
),
spaced AS (
    SELECT name,
           regexp_replace(strip_accents(lower(name)), '[-_''‘’\t-\r\x{85}\p{Z}]+', ' ', 'g') AS app_text,
           regexp_replace(strip_accents(lower(name)), '[-_\t-\r\x{85}\p{Z}]+', ' ', 'g') AS map_text,
           regexp_replace(lower(name), '[-_'']', ' ', 'g') AS audit_text
    FROM names
    WHERE name IS NOT NULL
),
spelled AS (
    SELECT name,
           replace(replace(trim(app_text), 'saint ', 'st '), 'sainte ', 'ste ') AS app_text,
           replace(trim(map_text), '’', '''') AS map_text,
           regexp_replace(audit_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS audit_key
    FROM spaced
)
SELECT name, coalesce(a.canonical, app_text) AS app_key, coalesce(m.canonical, map_text) AS map_key, audit_key
FROM spelled
LEFT JOIN name_fixes a ON a.profile = 'app' AND a.spelling = app_text
LEFT JOIN name_fixes m ON m.profile = 'map' AND m.spelling = map_text
