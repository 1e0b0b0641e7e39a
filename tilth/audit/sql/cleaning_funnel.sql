WITH progress AS (
    SELECT CASE WHEN recovered_yield IS NULL THEN 0 WHEN NOT known_department THEN 1
                WHEN NOT known_year THEN 2 WHEN area > 0 THEN 4 ELSE 3 END AS last_step
    FROM {harvest_climate_flags}
),
steps(step_no, step) AS (VALUES (0, 'original'), (1, 'has_yield'), (2, 'department'), (3, 'year'), (4, 'area'))
SELECT *, 100 * n_rows / nullif((SELECT count(*) FROM harvests), 0) AS pct_of_original
FROM (SELECT *, (SELECT count(*) FROM progress WHERE last_step >= step_no) AS n_rows FROM steps)
