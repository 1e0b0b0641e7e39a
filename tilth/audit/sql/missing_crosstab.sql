WITH states(state) AS (VALUES ('missing'), ('present'), ('All'))
SELECT y.state AS yield_state, a.state AS area_state, p.state AS production_state,
       (SELECT count(*) FROM {harvest_reports}
        WHERE y.state IN ('All', if(yield IS NULL, 'missing', 'present'))
          AND a.state IN ('All', if(area IS NULL, 'missing', 'present'))
          AND p.state IN ('All', if(production IS NULL, 'missing', 'present'))) AS n
FROM states y, states a, states p
