WITH counts AS (
    SELECT department AS nom_dep, year, count(*) - count(yield) AS n
    FROM {harvest_reports}
    WHERE department IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT nom_dep, year, coalesce(n, 0) AS n_missing
    FROM (
        SELECT nom_dep, unnest((SELECT list(DISTINCT year) FROM counts)) AS year
        FROM (SELECT DISTINCT nom_dep FROM counts WHERE n > 0)
    )
    LEFT JOIN counts USING (nom_dep, year)
)
SELECT *
FROM cells
JOIN (
    SELECT nom_dep, row_number() OVER (ORDER BY list(n_missing ORDER BY year) DESC, nom_dep) AS place
    FROM cells
    GROUP BY nom_dep
) USING (nom_dep)
