-- Historical readings with NaN as null and a trimmed name.
SELECT * REPLACE (if(isnan(value), NULL, value) AS value),
       regexp_replace(nom_dep, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
FROM climate_readings
WHERE scenario = 'historical'
