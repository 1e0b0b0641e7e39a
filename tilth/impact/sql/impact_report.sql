SELECT scenario, impact_usd, coalesce(n_departments, 0) AS n_departments, coalesce(n_declining, 0) AS n_declining,
       mean_pct_change, worst_department, worst_pct_change, extra_land_ha, co2_t, land_saved_ha, co2_saved_t
FROM {financial_impact}
LEFT JOIN (
    SELECT scenario, count(*) AS n_departments, count(*) FILTER (pct_change < 0) AS n_declining,
           avg(pct_change) AS mean_pct_change, min(pct_change) AS worst_pct_change,
           min(nom_dep) FILTER (place = 1 AND pct_change IS NOT NULL) AS worst_department
    FROM {yield_vulnerability}
    GROUP BY scenario
) USING (scenario)
LEFT JOIN {carbon_totals} USING (scenario)
LEFT JOIN {reallocation_gain} USING (scenario)
WHERE NOT is_overall
