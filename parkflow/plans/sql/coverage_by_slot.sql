-- Per 5-minute slot from the first to the last polled slot: polls landed, distinct
-- pages, items fetched before each poll's stop, and whether any poll was cut short.
WITH counts AS (
WITH d AS (SELECT DISTINCT * FROM feed_pages),
q AS (SELECT feed, poll_ts, skip, CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.value') = 'ARRAY' THEN json_array_length(body, '$.value') END AS n FROM d),
s AS (SELECT feed, poll_ts, min(skip) AS stop FROM q WHERE n IS NULL OR n = 0 GROUP BY feed, poll_ts)
SELECT q.feed, q.poll_ts,
       CAST(coalesce(sum(CASE WHEN s.stop IS NULL OR q.skip < s.stop THEN coalesce(q.n, 0) ELSE 0 END), 0) AS BIGINT) AS fetched,
       coalesce(bool_or(q.skip = s.stop AND q.n IS NULL), false) AS truncated
FROM q LEFT JOIN s USING (feed, poll_ts)
GROUP BY q.feed, q.poll_ts
), slots AS (
  SELECT DISTINCT feed, poll_ts,
         CAST(floor(epoch(poll_ts)) AS BIGINT) AS e
  FROM feed_pages
), stamped AS (
  SELECT feed, poll_ts, e - e % 3600 + 300 * CAST(floor((2 * floor((e % 3600) / 60) + 5) / 10) AS BIGINT) AS s
  FROM slots
), pages AS (
  SELECT feed, poll_ts, count(DISTINCT skip) AS n_pages FROM feed_pages GROUP BY feed, poll_ts
), per_slot AS (
  SELECT st.s, count(*) AS n_polls, sum(p.n_pages) AS n_pages, sum(c.fetched) AS fetched, bool_or(c.truncated) AS truncated
  FROM counts c JOIN stamped st USING (feed, poll_ts) JOIN pages p USING (feed, poll_ts)
  GROUP BY st.s
), axis AS (
  SELECT unnest(range((SELECT min(s) FROM per_slot), (SELECT max(s) FROM per_slot) + 1, 300)) AS s
)
SELECT strftime(timezone('UTC', to_timestamp(axis.s)), '%Y-%m-%dT%H:%M:%SZ') AS dt,
       coalesce(n_polls, 0) AS n_polls, coalesce(n_pages, 0) AS n_pages,
       coalesce(fetched, 0) AS fetched, coalesce(truncated, false) AS truncated
FROM axis LEFT JOIN per_slot USING (s)
