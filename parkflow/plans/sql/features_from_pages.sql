-- One GeoJSON feature per kept item whose lot type is neither null nor Y.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
q AS (SELECT *, CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.value') = 'ARRAY' THEN json_array_length(body, '$.value') END AS n FROM d),
s AS (SELECT feed, poll_ts, min(skip) AS stop FROM q WHERE n IS NULL OR n = 0 GROUP BY feed, poll_ts),
k AS (SELECT q.* FROM q LEFT JOIN s USING (feed, poll_ts) WHERE s.stop IS NULL OR q.skip < s.stop),
i AS (SELECT feed, poll_ts, skip,
         unnest(json_extract(body, '$.value[*]')) AS item,
         generate_subscripts(json_extract(body, '$.value[*]'), 1) - 1 AS item_index
  FROM k
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY'),
r AS (SELECT feed, poll_ts, strftime(timezone('UTC', to_timestamp(e - e % 3600 + 300 * CAST(floor((2 * floor((e % 3600) / 60) + 5) / 10) AS BIGINT))), '%Y-%m-%dT%H:%M:%SZ') AS dt,
         json_extract_string(item, '$.CarParkID') AS id,
         json_extract_string(item, '$.Development') AS development,
         json_extract_string(item, '$.Location') AS location,
         json_extract_string(item, '$.AvailableLots') AS availableLots,
         json_extract_string(item, '$.LotType') AS lotType
  FROM (SELECT *, CAST(floor(epoch(poll_ts)) AS BIGINT) AS e FROM i)),
x AS (SELECT *, coalesce(string_split(location, ' ')[1], '') AS lat, coalesce(string_split(location, ' ')[2], '') AS lon,
             TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
      FROM r WHERE lotType IS NOT NULL AND lotType <> 'Y')
SELECT dt AS properties_dt, coalesce(id, '') AS properties_id, coalesce(development, '') AS properties_development,
       available, lat, lon,
       '{"type":"Feature","properties":{"dt":' || to_json(coalesce(dt, '')) ||
       ',"id":' || to_json(coalesce(id, '')) ||
       ',"development":' || to_json(coalesce(development, '')) ||
       ',"available":' || coalesce(CAST(available AS VARCHAR), 'null') ||
       '},"geometry":{"type":"Point","coordinates":[' || to_json(lon) || ',' || to_json(lat) || ']}}' AS feature
FROM x
