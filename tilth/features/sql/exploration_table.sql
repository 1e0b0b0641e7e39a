SELECT *,
       near_surface_air_temperature_max + daily_maximum_near_surface_air_temperature_max
           + precipitation_max IS NOT NULL AS complete
FROM (SELECT trimmed AS nom_dep, year, recovered_yield AS yield FROM {harvest_reports})
LEFT JOIN {yearly_metric_stats} USING (nom_dep, year)
WHERE yield IS NOT NULL AND nom_dep IN (SELECT trimmed FROM {past_readings})
