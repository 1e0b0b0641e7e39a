SELECT scenario, nom_dep, future_yield, hist_area, hist_production,
       row_number() OVER (PARTITION BY scenario ORDER BY future_yield DESC, nom_dep)
           > count(*) OVER (PARTITION BY scenario) - 20 AS dropped
FROM {land_use}
