WITH departments AS (
    SELECT scenario, avg(predicted_yield) AS yield,
           row_number() OVER (PARTITION BY scenario ORDER BY avg(predicted_yield) DESC) AS place
    FROM forecasts
    WHERE nom_dep IS NOT NULL AND NOT isnan(predicted_yield)
    GROUP BY scenario, nom_dep
),
means AS (
    SELECT scenario, false AS is_overall, avg(yield ORDER BY place) FILTER (place <= 70) AS best_yield,
           avg(yield ORDER BY place) AS average_yield,
           (SELECT sum(coalesce(area, 0)) / count(DISTINCT year) FROM {silver_yield}) AS mean_yearly_area
    FROM (SELECT DISTINCT scenario FROM forecasts)
    LEFT JOIN departments USING (scenario)
    GROUP BY scenario
),
valued AS (SELECT *, (best_yield - average_yield) * mean_yearly_area * 120 AS impact_usd FROM means)
FROM valued
UNION ALL
SELECT 'All', true, NULL, NULL, NULL, avg(impact_usd) FROM valued
