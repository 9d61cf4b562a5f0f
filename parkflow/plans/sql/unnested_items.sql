-- One row per element of each page's value array, with its 0-based position.
WITH i AS (SELECT feed, poll_ts, skip,
         unnest(json_extract(body, '$.value[*]')) AS item,
         generate_subscripts(json_extract(body, '$.value[*]'), 1) - 1 AS item_index
  FROM feed_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY')
SELECT feed, poll_ts, skip, CAST(item_index AS INTEGER) AS item_index,
       json_extract_string(item, '$.CarParkID') AS id,
         json_extract_string(item, '$.Development') AS development,
         json_extract_string(item, '$.Location') AS location,
         json_extract_string(item, '$.AvailableLots') AS availableLots,
         json_extract_string(item, '$.LotType') AS lotType
FROM i
