WITH texts(table_name, column_name, value) AS (
    SELECT 'harvests', 'department', department FROM harvests
    UNION ALL
    SELECT 'climate_readings', unnest(['scenario', 'nom_dep', 'code_dep', 'metric']),
           unnest([scenario, nom_dep, code_dep, metric])
    FROM climate_readings
)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INT AS place,
       value, count(*) AS n, count(value) OVER (PARTITION BY column_name) AS n_distinct
FROM texts
GROUP BY table_name, column_name, value
QUALIFY place <= CASE WHEN table_name = 'harvests' THEN 15 ELSE 10 END
