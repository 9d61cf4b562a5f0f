-- Per poll: items on the distinct pages before the stop, and whether the page at
-- the stop failed.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
q AS (SELECT feed, poll_ts, skip, CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.value') = 'ARRAY' THEN json_array_length(body, '$.value') END AS n FROM d),
s AS (SELECT feed, poll_ts, min(skip) AS stop FROM q WHERE n IS NULL OR n = 0 GROUP BY feed, poll_ts)
SELECT q.feed, q.poll_ts,
       CAST(coalesce(sum(CASE WHEN s.stop IS NULL OR q.skip < s.stop THEN coalesce(q.n, 0) ELSE 0 END), 0) AS BIGINT) AS fetched,
       coalesce(bool_or(q.skip = s.stop AND q.n IS NULL), false) AS truncated
FROM q LEFT JOIN s USING (feed, poll_ts)
GROUP BY q.feed, q.poll_ts
