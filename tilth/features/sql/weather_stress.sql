SELECT *
FROM {dry_spells}
JOIN {extreme_days} USING (scenario, nom_dep, year)
