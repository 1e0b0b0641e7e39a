WITH expected AS (
    SELECT unnest(['ssp1_2_6', 'ssp2_4_5', 'ssp5_8_5']) AS scenario, nom_dep
    FROM (SELECT DISTINCT nom_dep FROM {past_readings} WHERE nom_dep IS NOT NULL)
),
actual AS (
    SELECT scenario, nom_dep FROM climate_readings
    WHERE scenario IN ('ssp1_2_6', 'ssp2_4_5', 'ssp5_8_5') AND nom_dep IS NOT NULL
)
SELECT *, 'missing' AS side FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT *, 'extra' FROM (FROM actual EXCEPT FROM expected)
