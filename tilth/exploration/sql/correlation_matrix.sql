WITH names(name) AS (
    VALUES ('yield'), ('near_surface_air_temperature_mean'), ('near_surface_air_temperature_max'),
           ('daily_maximum_near_surface_air_temperature_mean'), ('daily_maximum_near_surface_air_temperature_max'),
           ('precipitation_mean'), ('precipitation_max')
),
cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS id, * EXCLUDE (nom_dep, year, complete) FROM {exploration_table} WHERE complete)
    ON COLUMNS(* EXCLUDE (id))
)
SELECT p.name AS column_a, q.name AS column_b, count(b.id) AS n,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r, (abs(r) > 0.7) IS TRUE AS is_high
FROM names p
JOIN names q ON p.name < q.name
LEFT JOIN cells a ON a.name = p.name
LEFT JOIN cells b ON b.name = q.name AND b.id = a.id
GROUP BY p.name, q.name
