-- One GeoJSON point feature per history row; null text written as "", coordinates
-- [lon, lat] as strings, available the leading integer of the count or null.
SELECT dt, id, available,
       '{"type":"Feature","properties":{"dt":' || to_json(coalesce(dt, '')) ||
       ',"id":' || to_json(coalesce(id, '')) ||
       ',"development":' || to_json(coalesce(development, '')) ||
       ',"available":' || coalesce(CAST(available AS VARCHAR), 'null') ||
       '},"geometry":{"type":"Point","coordinates":[' || to_json(coalesce(lon, '')) || ',' || to_json(coalesce(lat, '')) || ']}}' AS feature
FROM (SELECT *, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
      FROM lot_history)
