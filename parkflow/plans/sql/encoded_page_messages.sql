-- Every item of every page, stamped with its poll's slot, as a keyless JSON message.
WITH i AS (SELECT feed, poll_ts, skip,
         unnest(json_extract(body, '$.value[*]')) AS item,
         generate_subscripts(json_extract(body, '$.value[*]'), 1) - 1 AS item_index
  FROM feed_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY'),
r AS (SELECT strftime(timezone('UTC', to_timestamp(e - e % 3600 + 300 * CAST(floor((2 * floor((e % 3600) / 60) + 5) / 10) AS BIGINT))), '%Y-%m-%dT%H:%M:%SZ') AS dt,
         json_extract_string(item, '$.CarParkID') AS id,
         json_extract_string(item, '$.Development') AS development,
         json_extract_string(item, '$.Location') AS location,
         json_extract_string(item, '$.AvailableLots') AS availableLots,
         json_extract_string(item, '$.LotType') AS lotType
  FROM (SELECT *, CAST(floor(epoch(poll_ts)) AS BIGINT) AS e FROM i))
SELECT dt, id, development, location, availableLots, lotType, CAST(NULL AS BLOB) AS key,
       encode('{' || concat_ws(',',
           CASE WHEN dt IS NOT NULL THEN '"dt":' || to_json(dt) END,
           CASE WHEN id IS NOT NULL THEN '"id":' || to_json(id) END,
           CASE WHEN development IS NOT NULL THEN '"development":' || to_json(development) END,
           CASE WHEN location IS NOT NULL THEN '"location":' || to_json(location) END,
           CASE WHEN availableLots IS NOT NULL THEN '"availableLots":' || to_json(availableLots) END,
           CASE WHEN lotType IS NOT NULL THEN '"lotType":' || to_json(lotType) END) || '}') AS value
FROM r
