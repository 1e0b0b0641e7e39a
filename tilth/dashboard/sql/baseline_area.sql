SELECT trimmed AS department, arg_min(area, row_no) AS area_baseline
FROM {harvest_reports}
WHERE year = 2014 AND trimmed IS NOT NULL AND area IS NOT NULL
GROUP BY trimmed
