WITH r AS (
  SELECT id, lotType, try_cast(dt AS TIMESTAMPTZ) AS slot,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')),
s AS (SELECT id, lotType, slot, list_sort(list(DISTINCT n)) AS counts FROM r WHERE n IS NOT NULL AND slot IS NOT NULL GROUP BY ALL),
m AS (SELECT *, coalesce(counts = lag(counts) OVER w, false) AS same FROM s WINDOW w AS (PARTITION BY id, lotType ORDER BY slot)),
g AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY id, lotType ORDER BY slot) AS run FROM m)
SELECT id, lotType, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots, any_value(counts) AS counts
FROM g GROUP BY id, lotType, run
HAVING max(slot) - min(slot) >= INTERVAL 2 HOUR
