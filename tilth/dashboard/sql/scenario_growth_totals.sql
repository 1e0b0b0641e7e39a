SELECT scenario, year, growth_per_mille,
       coalesce(sum(area_baseline * growth), 0) AS total_area,
       coalesce(sum(yield_pred * area_baseline * growth), 0) AS total_production
FROM (
    SELECT *, pow(1 + growth_per_mille / 1000, year - 2014) AS growth
    FROM (SELECT *, unnest(range(-100, 101))::INT AS growth_per_mille FROM {projection_dashboard})
)
GROUP BY ALL
