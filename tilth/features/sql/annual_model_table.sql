SELECT *
FROM (SELECT department AS nom_dep, year, yield FROM {harvest_reports})
LEFT JOIN {annual_features} USING (nom_dep, year)
WHERE nom_dep IS NOT NULL AND year IS NOT NULL AND yield IS NOT NULL
