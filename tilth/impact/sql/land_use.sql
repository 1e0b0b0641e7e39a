SELECT *, CASE WHEN extra_land_ha IS NOT NULL AND row_number() OVER largest <= 15
               THEN row_number() OVER largest END::INT AS top_place
FROM (
    SELECT scenario, nom_dep, future_yield, hist_area, hist_yield * hist_area AS hist_production,
           hist_production / nullif(future_yield, 0) AS future_area_needed,
           future_area_needed - hist_area AS extra_land_ha, 100 * extra_land_ha AS co2_t
    FROM {yield_vulnerability}
    JOIN (SELECT nom_dep, avg(area) AS hist_area FROM {silver_yield} WHERE year BETWEEN 2010 AND 2014 GROUP BY ALL)
    USING (nom_dep)
)
WINDOW largest AS (PARTITION BY scenario ORDER BY extra_land_ha DESC NULLS LAST, nom_dep)
