WITH r AS (
  SELECT id, lotType, try_cast(dt AS TIMESTAMPTZ) AS slot,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND try_cast(dt AS TIMESTAMPTZ) IS NOT NULL)
SELECT s.id, s.lotType, t.slot, min(n) AS lowest, max(n) AS highest
FROM (SELECT DISTINCT id, lotType FROM r) s CROSS JOIN (SELECT DISTINCT slot FROM r) t
LEFT JOIN r ON r.id = s.id AND r.lotType IS NOT DISTINCT FROM s.lotType AND r.slot = t.slot
GROUP BY ALL
