SELECT nom_dep, year, temp_mean, precip_total,
       lag(temp_mean) OVER years AS temp_mean_lag1,
       lag(precip_total) OVER years AS precip_total_lag1
FROM {annual_features}
WINDOW years AS (PARTITION BY nom_dep ORDER BY year)
