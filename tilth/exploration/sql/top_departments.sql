SELECT row_number() OVER (ORDER BY avg(yield) DESC, department)::INT AS place, department,
       count(*) AS n_obs, avg(yield) AS mean_yield, median(yield) AS median_yield
FROM {harvest_reports}
WHERE department IS NOT NULL AND yield IS NOT NULL
GROUP BY department
QUALIFY place <= 20
