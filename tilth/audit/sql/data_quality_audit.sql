WITH sized(issue, n, total) AS (
    SELECT *, (SELECT count(*) FROM harvests)
    FROM (UNPIVOT (
        SELECT count(*) - count(yield) AS missing_yield,
               count(*) - count(area) AS missing_area,
               count(*) - count(production) AS missing_production,
               count(*) FILTER (area >= 0 AND area < 100) AS small_area,
               count(department) FILTER (NOT known_department) AS department_without_climate,
               count(year) FILTER (NOT known_year) AS year_without_climate
        FROM {harvest_climate_flags}
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'yield_outlier', (SELECT count(*) FROM {yield_outliers}), count(*) FROM harvests WHERE isfinite(yield)
    UNION ALL
    SELECT 'high_missing_department', count(*) FILTER (high_missing), count(*) FROM {missing_by_department}
    UNION ALL
    SELECT 'missing_climate', rows_any_missing, n_rows FROM {table_overview} WHERE table_name = 'climate_readings'
    UNION ALL
    SELECT 'negative_precipitation', count(*) FILTER (value < 0), count(*)
    FROM {past_readings} WHERE metric = 'precipitation'
)
SELECT *, 100 * n / nullif(total, 0) AS pct FROM sized
