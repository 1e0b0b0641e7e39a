SELECT nom_dep, count(*) AS n_obs, avg(yield) AS mean_yield, median(yield) AS median_yield,
       stddev_samp(yield) AS std_yield, n_obs < 20 AS few_observations,
       (std_yield > 1.5) IS TRUE AS high_variability
FROM {exploration_table}
GROUP BY nom_dep
