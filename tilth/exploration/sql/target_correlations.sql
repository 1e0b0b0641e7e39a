WITH annual AS (
    FROM {annual_model_table} UNION ALL BY NAME SELECT NULL AS yield
),
points(source, feature, x, y) AS (
    SELECT 'annual',
           unnest(['year', 'temp_mean', 'temp_std', 'temp_max', 'temp_growing_mean', 'temp_growing_max',
                   'precip_total', 'precip_growing_total']),
           unnest([year, temp_mean, temp_std, temp_max, temp_growing_mean, temp_growing_max,
                   precip_total, precip_growing_total]),
           yield
    FROM annual
    UNION ALL
    SELECT 'exploration', 'year', year, yield FROM {exploration_table}
    UNION ALL
    SELECT 'seasonal', unnest(['temp_growing', 'temp_winter']), unnest([temp_growing, temp_winter]), yield
    FROM {exploration_table}
    JOIN {growing_winter_features} USING (nom_dep, year)
    WHERE complete
    UNION ALL
    VALUES ('exploration', 'year', NULL, NULL), ('seasonal', 'temp_growing', NULL, NULL),
           ('seasonal', 'temp_winter', NULL, NULL)
)
SELECT source, feature, count(x + y) AS n, nullif(corr(x, y), 'NaN'::DOUBLE) AS r
FROM points
GROUP BY ALL
