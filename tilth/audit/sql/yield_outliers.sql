SELECT row_no, department, year, yield, area, production,
       q1 - 1.5 * (q3 - q1) AS low_bound, q3 + 1.5 * (q3 - q1) AS high_bound,
       100 * count(*) OVER () / n AS outlier_pct
FROM (
    SELECT *, quantile_cont(yield, 0.25) OVER () AS q1, quantile_cont(yield, 0.75) OVER () AS q3,
           count(*) OVER () AS n
    FROM {harvest_reports}
    WHERE isfinite(yield)
)
WHERE yield < low_bound OR yield > high_bound
