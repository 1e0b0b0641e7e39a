SELECT scenario, year, metric, count(mean_value) AS n_series, avg(mean_value) AS national_mean
FROM {yearly_distribution}
WHERE metric = (
    SELECT metric FROM climate_readings WHERE metric IS NOT NULL
    GROUP BY metric ORDER BY count(*) DESC, metric LIMIT 1
)
GROUP BY ALL
