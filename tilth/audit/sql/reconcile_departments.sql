SELECT coalesce(h.trimmed, c.trimmed) AS nom_dep,
       h.trimmed IS NOT NULL AS in_yield, c.trimmed IS NOT NULL AS in_climate
FROM (SELECT DISTINCT trimmed FROM {harvest_reports} WHERE trimmed IS NOT NULL) h
FULL JOIN (SELECT DISTINCT trimmed FROM {past_readings} WHERE trimmed IS NOT NULL) c
  ON h.trimmed = c.trimmed
