-- Harvest rows with NaN as null, a trimmed name and the yield after recovery.
SELECT *, coalesce(yield, CASE WHEN area > 0 THEN production / area END) AS recovered_yield
FROM (
    SELECT row_no, department, year,
           if(isnan(yield), NULL, yield) AS yield,
           if(isnan(area), NULL, area) AS area,
           if(isnan(production), NULL, production) AS production,
           regexp_replace(department, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM harvests
)
