SELECT dataset, nom_dep, year, dense_rank() OVER (ORDER BY nom_dep) - 1 AS dep_code,
       * EXCLUDE (dataset, scenario, nom_dep, year)
FROM {gold_datasets}
WHERE dataset <> 'scenarios'
