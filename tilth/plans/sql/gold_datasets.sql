SELECT CASE WHEN year <= 2011 THEN 'training' ELSE 'validation' END AS dataset,
       NULL::VARCHAR AS scenario, nom_dep, year, yield, f.* EXCLUDE (scenario, nom_dep, year)
FROM {silver_yield}
JOIN {gold_features} f USING (nom_dep, year)
WHERE f.scenario = 'historical'
UNION ALL BY NAME
SELECT 'scenarios' AS dataset, * FROM {gold_features} WHERE scenario <> 'historical'
