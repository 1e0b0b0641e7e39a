SELECT year, coalesce(sum(production), 0) AS total_production, coalesce(sum(area), 0) AS total_area,
       coalesce(sum(yield * area), 0) / greatest(total_area, 1e-9) AS weighted_yield
FROM {harvest_reports}
WHERE year IS NOT NULL
GROUP BY year
