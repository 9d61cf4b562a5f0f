-- Each failed page request once: error (no body) before malformed (not JSON) before
-- no_value (no value array).
WITH f AS (
  SELECT feed, poll_ts, skip, status, error,
         CASE WHEN body IS NULL THEN 'error'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN coalesce(json_type(body, '$.value'), '') <> 'ARRAY' THEN 'no_value' END AS reason
  FROM feed_pages
), r AS (
  SELECT *, CASE reason WHEN 'error' THEN 0 WHEN 'malformed' THEN 1 ELSE 2 END AS rank FROM f WHERE reason IS NOT NULL
)
SELECT feed, poll_ts, skip, arg_min(reason, rank) AS reason, arg_min(status, rank) AS status, arg_min(error, rank) AS error
FROM r
GROUP BY feed, poll_ts, skip
