-- The 25 selectable slots of every view request: "now" floored to 5 minutes and the
-- 24 slots before it.
SELECT request_id, to_timestamp(e) AS slot, e * 1000 AS slot_ms,
       strftime(timezone('UTC', to_timestamp(e)), '%Y-%m-%dT%H:%M:%SZ') AS dt
FROM (SELECT request_id, CAST(floor(epoch(requested_at) / 300) * 300 AS BIGINT) - k * 300 AS e
      FROM view_requests, range(25) AS t(k))
