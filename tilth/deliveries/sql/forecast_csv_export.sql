SELECT scenario, nullif(nom_dep, '') AS nom_dep, year,
       if(isnan(predicted_yield), NULL, predicted_yield) AS predicted_yield
FROM forecasts
