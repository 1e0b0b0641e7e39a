SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY pct_change NULLS LAST, nom_dep) AS place
FROM (
    SELECT scenario, nom_dep, hist_yield, future_yield, future_yield - hist_yield AS abs_change,
           100 * (abs_change / nullif(hist_yield, 0)) AS pct_change
    FROM (SELECT nom_dep, avg(yield) AS hist_yield FROM {silver_yield} WHERE year BETWEEN 2010 AND 2014 GROUP BY ALL)
    JOIN (
        SELECT scenario, nom_dep, avg(predicted_yield) AS future_yield
        FROM forecasts
        WHERE year BETWEEN 2040 AND 2050 AND NOT isnan(predicted_yield)
        GROUP BY ALL
    ) USING (nom_dep)
)
