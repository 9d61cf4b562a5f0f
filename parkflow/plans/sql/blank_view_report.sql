-- Every blank request compared with all slots before its own; fine for small tables.
WITH f AS (SELECT file_path, max(file_mtime) AS arrived FROM lot_history GROUP BY file_path),
h AS (SELECT dt, try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n, min(arrived) AS arrived
      FROM lot_history JOIN f USING (file_path)
      WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND try_cast(dt AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL),
r AS (SELECT request_id, requested_at, min_available AS low, CASE WHEN hide_large THEN 200 ELSE 9223372036854775807 END AS high,
             strftime(make_timestamp(slot_ms // 1000 * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS slot
      FROM view_requests),
b AS (SELECT r.*, (SELECT min(arrived) FROM h WHERE h.dt = r.slot AND n BETWEEN low AND high) AS filled_at FROM r)
SELECT request_id, slot, filled_at,
       (SELECT max(dt) FROM h WHERE h.dt < b.slot AND n BETWEEN low AND high AND arrived <= requested_at) AS instead
FROM b WHERE filled_at IS NULL OR filled_at > requested_at
