SELECT 'history_unmatched' AS warning, department
FROM {history_dashboard} WHERE department IS NOT NULL AND department_geo IS NULL
UNION
SELECT 'forecast_unmatched', department FROM {projection_dashboard} WHERE department_geo IS NULL
UNION
SELECT 'no_baseline_area', department FROM {projection_dashboard} WHERE area_baseline IS NULL
