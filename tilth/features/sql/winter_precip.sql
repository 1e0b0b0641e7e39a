SELECT scenario, nom_dep, year + (month(time) >= 9)::INT AS year,
       coalesce(sum(precip), 0) AS winter_precip_total
FROM {silver_climate}
WHERE month(time) >= 9 OR month(time) <= 2
GROUP BY 1, 2, 3
