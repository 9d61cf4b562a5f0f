-- The history rebuilt from the whole log as read back from CSV: text trimmed,
-- empty text null.
SELECT nullif(trim(dt), '') AS dt, nullif(trim(id), '') AS id, nullif(trim(development), '') AS development,
       nullif(trim(availableLots), '') AS availableLots, nullif(trim(string_split(location, ' ')[1]), '') AS lat,
       nullif(trim(string_split(location, ' ')[2]), '') AS lon,
       strftime(timezone('Asia/Singapore', CASE WHEN regexp_matches(dt, '[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(dt AS TIMESTAMPTZ) END), '%Y%m%d_%H%M') AS _dt FROM (
SELECT "partition", "offset",
       json_extract_string(txt, '$.dt') AS dt,
       json_extract_string(txt, '$.id') AS id,
       json_extract_string(txt, '$.development') AS development,
       json_extract_string(txt, '$.location') AS location,
       json_extract_string(txt, '$.availableLots') AS availableLots,
       json_extract_string(txt, '$.lotType') AS lotType
FROM (SELECT "partition", "offset", value,
             CASE WHEN json_valid(try(decode(value))) THEN
               CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END END AS txt
      FROM feed_messages)
WHERE value IS NULL OR txt IS NOT NULL
) WHERE lotType IS NOT NULL AND lotType <> 'Y'
