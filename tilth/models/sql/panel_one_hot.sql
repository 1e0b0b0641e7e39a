WITH slots AS (
    SELECT *, row_number() OVER (ORDER BY block, value) - 1 AS slot
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS block, unnest([nom_dep, soil_class, sowing_type]) AS value
        FROM {panel_impute}
        WHERE split = 'train'
    )
    WHERE value IS NOT NULL
)
SELECT row_no, split, d.slot AS dep_slot, s.slot AS soil_slot, w.slot AS sowing_slot,
       (SELECT count(*) FROM slots) AS n_indicators
FROM {panel_impute}
LEFT JOIN slots d ON d.block = 1 AND d.value = nom_dep
LEFT JOIN slots s ON s.block = 2 AND s.value = soil_class
LEFT JOIN slots w ON w.block = 3 AND w.value = sowing_type
