WITH labelled AS (
    SELECT row_no, CASE WHEN year <= 2012 THEN 'train' WHEN year <= 2016 THEN 'validation' ELSE 'test' END AS split,
           nom_dep, year, yield, soil_class, sowing_type,
           if(isnan(nitrogen_kg_ha), NULL, nitrogen_kg_ha) AS nitrogen_kg_ha,
           if(isnan(irrigated_pct), NULL, irrigated_pct) AS irrigated_pct,
           if(isnan(spring_temp_c), NULL, spring_temp_c) AS spring_temp_c,
           if(isnan(spring_rain_mm), NULL, spring_rain_mm) AS spring_rain_mm
    FROM model_panel
    WHERE scenario = 'historical' AND year IS NOT NULL AND NOT isnan(yield)
),
train AS (FROM labelled WHERE split = 'train'),
modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM (SELECT name, value, count(*) AS n FROM (UNPIVOT train ON nom_dep, soil_class, sowing_type) GROUP BY ALL)
    GROUP BY name
)
SELECT * REPLACE (
    coalesce(nom_dep, (SELECT value FROM modes WHERE name = 'nom_dep')) AS nom_dep,
    coalesce(soil_class, (SELECT value FROM modes WHERE name = 'soil_class')) AS soil_class,
    coalesce(sowing_type, (SELECT value FROM modes WHERE name = 'sowing_type')) AS sowing_type,
    coalesce(nitrogen_kg_ha, (SELECT median(nitrogen_kg_ha) FROM train)) AS nitrogen_kg_ha,
    coalesce(irrigated_pct, (SELECT median(irrigated_pct) FROM train)) AS irrigated_pct,
    coalesce(spring_temp_c, (SELECT median(spring_temp_c) FROM train)) AS spring_temp_c,
    coalesce(spring_rain_mm, (SELECT median(spring_rain_mm) FROM train)) AS spring_rain_mm
)
FROM labelled
