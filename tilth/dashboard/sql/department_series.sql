SELECT trimmed AS department, row_number() OVER (PARTITION BY trimmed ORDER BY year, row_no) AS point_no,
       year, yield, area, production
FROM {harvest_reports}
WHERE trimmed IS NOT NULL AND year IS NOT NULL
