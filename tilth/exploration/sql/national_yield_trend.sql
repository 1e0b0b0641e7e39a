SELECT year, count(*) AS n_rows, avg(yield) AS mean_yield
FROM {exploration_table}
WHERE year IS NOT NULL
GROUP BY year
