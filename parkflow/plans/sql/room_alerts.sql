WITH r AS (
  SELECT id, lotType, try_cast(dt AS TIMESTAMPTZ) AS slot,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')),
s AS (SELECT id, lotType, slot, max(n) >= 20 AS has_room, max(n) AS available FROM r WHERE n IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)
SELECT id, lotType, slot, has_room, available FROM s
QUALIFY has_room <> lag(has_room) OVER (PARTITION BY id, lotType ORDER BY slot)
