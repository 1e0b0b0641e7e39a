SELECT nom_dep,
       count(*) AS n_days,
       count(*) - count(temp_max) AS n_without_temp_max,
       count(*) - count(precip) AS n_without_precip
FROM {silver_climate}
WHERE scenario = 'ssp2_4_5'
GROUP BY nom_dep
HAVING count(*) > count(temp_max)
