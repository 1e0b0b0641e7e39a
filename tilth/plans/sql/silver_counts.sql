UNPIVOT (
    SELECT count(*) AS raw_yield_rows,
           count(recovered_yield) - count(yield) AS recovered,
           count(*) FILTER (department_covered) AS after_department,
           count(*) FILTER (department_covered AND year_covered) AS after_year,
           (SELECT count(*) FROM {silver_yield}) AS silver_yield_rows,
           (SELECT count(*) FROM {silver_climate}) AS silver_climate_rows,
           (SELECT count(DISTINCT scenario) FROM {silver_climate}) AS scenarios,
           (SELECT count(*) FROM {missing_metric_departments}) AS incomplete_departments
    FROM (
        SELECT *, trimmed IN (SELECT nom_dep FROM {past_readings}) AS department_covered,
               year IN (SELECT year FROM {past_readings}) AS year_covered
        FROM {harvest_reports}
    )
) ON COLUMNS(*) INTO NAME counter VALUE n
