SELECT scenario, nom_dep, year,
       row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY island) AS run_no,
       min(time) AS start_time, max(time) AS end_time, count(*) AS run_length
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY day_no) AS island
    FROM (
        SELECT *, row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY time, code_dep) AS day_no
        FROM {silver_climate}
    )
    WHERE precip < 0.1
)
GROUP BY scenario, nom_dep, year, island
