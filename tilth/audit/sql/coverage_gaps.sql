SELECT *, count(*) OVER (PARTITION BY nom_dep) AS n_missing_years
FROM (
    SELECT nom_dep, unnest(range(1982, 2015))::INT AS year
    FROM (SELECT DISTINCT nom_dep FROM {past_readings} WHERE nom_dep IS NOT NULL)
    EXCEPT
    SELECT nom_dep, year FROM {past_readings}
)
