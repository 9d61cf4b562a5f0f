-- Per poll, the landed pages before the first failed or empty page; repeats kept.
WITH q AS (SELECT *, CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.value') = 'ARRAY' THEN json_array_length(body, '$.value') END AS n FROM feed_pages),
s AS (SELECT feed, poll_ts, min(skip) AS stop FROM q WHERE n IS NULL OR n = 0 GROUP BY feed, poll_ts)
SELECT q.feed, q.poll_ts, q.skip, q.fetched_at, q.status, q.body, q.error
FROM q LEFT JOIN s USING (feed, poll_ts)
WHERE s.stop IS NULL OR q.skip < s.stop
