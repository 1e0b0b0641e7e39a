SELECT s.*, footprint_ha - hist_area_ha AS net_extra_ha, needed_area_ha - footprint_ha AS land_saved_ha,
       100 * land_saved_ha AS co2_saved_t, 100 * co2_saved_t / nullif(co2_t, 0) AS co2_saved_pct
FROM (
    SELECT scenario, count(*) FILTER (NOT dropped) AS n_kept,
           avg(l.future_yield) FILTER (NOT dropped) AS kept_mean_yield,
           coalesce(sum(future_area_needed) FILTER (NOT dropped), 0)
               + coalesce(sum(l.hist_production) FILTER (dropped), 0) / nullif(kept_mean_yield, 0) AS footprint_ha,
           coalesce(sum(l.hist_area) FILTER (dropped), 0) AS freed_land_ha
    FROM {land_use} l
    JOIN {reallocation_plan} USING (scenario, nom_dep)
    GROUP BY scenario
) s
JOIN {carbon_totals} USING (scenario)
