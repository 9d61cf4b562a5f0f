-- How many history rows each view request's map shows.
WITH h AS (
  SELECT dt, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
  FROM lot_history
), r AS (
  SELECT request_id, min_available, hide_large,
         strftime(timezone('UTC', to_timestamp(floor(slot_ms / 1000))), '%Y-%m-%dT%H:%M:%SZ') AS slot_text
  FROM view_requests
)
SELECT r.request_id,
       count(h.available) FILTER (WHERE h.available >= r.min_available
                                  AND (NOT r.hide_large OR h.available <= 200)) AS n_rows
FROM r LEFT JOIN h ON h.dt = r.slot_text
GROUP BY r.request_id
