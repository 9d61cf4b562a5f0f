-- Each poll's 5-minute slot: the hour plus 5 * floor(m / 5 + 0.5) minutes, as UTC text.
SELECT DISTINCT feed, poll_ts, strftime(timezone('UTC', to_timestamp(e - e % 3600 + 300 * CAST(floor((2 * floor((e % 3600) / 60) + 5) / 10) AS BIGINT))), '%Y-%m-%dT%H:%M:%SZ') AS dt
FROM (SELECT feed, poll_ts, CAST(floor(epoch(poll_ts)) AS BIGINT) AS e FROM feed_pages)
