-- One GeoJSON point feature per history row with numeric coordinates (null when the
-- text is not a decimal number).
WITH h AS (
  SELECT *, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available,
         CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS lon_num,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat_num
  FROM lot_history
)
SELECT dt, id, lon_num, lat_num,
       '{"type":"Feature","properties":{"dt":' || to_json(coalesce(dt, '')) ||
       ',"id":' || to_json(coalesce(id, '')) ||
       ',"development":' || to_json(coalesce(development, '')) ||
       ',"available":' || coalesce(CAST(available AS VARCHAR), 'null') ||
       '},"geometry":{"type":"Point","coordinates":[' || coalesce(CAST(lon_num AS VARCHAR), 'null') || ',' || coalesce(CAST(lat_num AS VARCHAR), 'null') || ']}}' AS feature
FROM h
