SELECT count(*) AS n_rows, count(yield) AS with_yield, count(*) FILTER (has_climate) AS with_climate,
       count(yield) FILTER (has_climate) AS with_both, n_rows - with_yield AS lost_missing_yield,
       with_yield - with_both AS lost_missing_climate, 100 * with_both / nullif(n_rows, 0) AS pct_usable
FROM {harvest_climate_flags}
