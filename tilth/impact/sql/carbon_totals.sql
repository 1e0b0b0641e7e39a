SELECT *, extra_land_ha / 100 AS extra_land_km2,
       100 * extra_land_ha / nullif(hist_area_ha, 0) AS area_increase_pct, 100 * extra_land_ha AS co2_t
FROM (
    SELECT scenario, coalesce(sum(hist_area), 0) AS hist_area_ha,
           coalesce(sum(future_area_needed), 0) AS needed_area_ha, coalesce(sum(extra_land_ha), 0) AS extra_land_ha
    FROM {land_use}
    GROUP BY scenario
)
