WITH numbers(column_name, bins, x) AS (
    SELECT 'yield', 40, yield FROM harvests WHERE isfinite(yield)
    UNION ALL
    SELECT 'value', 60, value FROM climate_readings WHERE isfinite(value)
),
spans AS (
    SELECT column_name, bins,
           min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM numbers
    GROUP BY ALL
),
hits AS (
    SELECT column_name, least(floor((x - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS n
    FROM numbers
    JOIN spans USING (column_name, bins)
    GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / bins AS bin_low,
       lo + (bin + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans)
LEFT JOIN hits USING (column_name, bin)
