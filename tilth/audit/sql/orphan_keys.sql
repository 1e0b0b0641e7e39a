SELECT nom_dep, year FROM {silver_yield}
EXCEPT
SELECT nom_dep, year FROM {silver_climate} WHERE scenario = 'historical'
