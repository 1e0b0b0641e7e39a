SELECT scenario, year, count(*) FILTER (counts) AS n_rows,
       coalesce(sum(production_pred) FILTER (counts), 0) AS total_production,
       coalesce(sum(area_adj) FILTER (counts), 0) AS total_area,
       total_production / greatest(total_area, 1e-9) AS weighted_yield
FROM (SELECT *, department_geo IS NOT NULL AND production_pred IS NOT NULL AS counts FROM {projection_dashboard})
GROUP BY scenario, year
