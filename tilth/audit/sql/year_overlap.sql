SELECT year, coalesce(h.n, 0) AS yield_rows, coalesce(c.n, 0) AS climate_rows,
       CASE WHEN c.n IS NULL THEN 'yield_only' WHEN h.n IS NULL THEN 'climate_only' ELSE 'both' END AS side
FROM (SELECT year, count(*) AS n FROM harvests GROUP BY year) h
FULL JOIN (SELECT year, count(*) AS n FROM {past_readings} GROUP BY year) c USING (year)
WHERE year IS NOT NULL
