SELECT metric, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (isinf(value)) AS n_infinite, count(*) FILTER (value < 0) AS n_negative,
       100 * n_negative / n_rows AS pct_negative,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) FILTER (x < 0) AS min_negative, max(x) FILTER (x < 0) AS max_negative
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM {past_readings})
WHERE metric IS NOT NULL
GROUP BY metric
