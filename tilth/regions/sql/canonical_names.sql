SELECT *
FROM {name_keys}
WHERE name IN (
    SELECT department FROM harvests
    UNION SELECT nom_dep FROM climate_readings
    UNION SELECT nom_dep FROM forecasts
)
