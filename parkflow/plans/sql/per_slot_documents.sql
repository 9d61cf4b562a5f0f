-- One FeatureCollection per slot, features sorted by their text.
WITH f AS (
  SELECT dt,
         '{"type":"Feature","properties":{"dt":' || to_json(coalesce(dt, '')) ||
         ',"id":' || to_json(coalesce(id, '')) ||
         ',"development":' || to_json(coalesce(development, '')) ||
         ',"available":' || coalesce(CAST(TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS VARCHAR), 'null') ||
         '},"geometry":{"type":"Point","coordinates":[' || to_json(coalesce(lon, '')) || ',' || to_json(coalesce(lat, '')) || ']}}' AS feature
  FROM lot_history
)
SELECT dt, '{"type":"FeatureCollection","features":[' || string_agg(feature, ',' ORDER BY feature) || ']}' AS document,
       count(*) AS n_features
FROM f
GROUP BY dt
