-- Per slot: messages (bad ones and unreadable dt left out) and how many seconds after
-- the slot they were appended: min, exact median of whole seconds, max, and how many
-- came over 10 minutes late.
WITH r AS (
SELECT "timestamp",
       json_extract_string(txt, '$.dt') AS dt,
       json_extract_string(txt, '$.id') AS id,
       json_extract_string(txt, '$.development') AS development,
       json_extract_string(txt, '$.location') AS location,
       json_extract_string(txt, '$.availableLots') AS availableLots,
       json_extract_string(txt, '$.lotType') AS lotType
FROM (SELECT "timestamp", value,
             CASE WHEN json_valid(try(decode(value))) THEN
               CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END END AS txt
      FROM feed_messages)
WHERE value IS NULL OR txt IS NOT NULL
), t AS (
  SELECT dt, (epoch_us("timestamp") - epoch_us(CASE WHEN regexp_matches(dt, '[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(dt AS TIMESTAMPTZ) END)) / 1e6 AS lag FROM r
)
SELECT dt, count(*) AS n_messages, min(lag) AS min_lag_s, quantile_cont(floor(lag), 0.5) AS median_lag_s,
       max(lag) AS max_lag_s, CAST(sum(CASE WHEN lag > 600 THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM t
WHERE lag IS NOT NULL
GROUP BY dt
