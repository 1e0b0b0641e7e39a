SELECT nom_dep, year, yield, count(*) OVER w AS n_obs,
       CASE WHEN n_obs >= 20 AND min(year) OVER w < max(year) OVER w
            THEN regr_slope(yield, year) OVER w END AS slope,
       avg(yield) OVER w + slope * (year - avg(year) OVER w) AS trend_yield,
       yield - trend_yield AS anomaly
FROM {silver_yield}
WHERE isfinite(yield)
WINDOW w AS (PARTITION BY nom_dep)
