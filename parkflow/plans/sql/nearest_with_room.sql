-- All places of a slot compared with each other; fine for small tables.
WITH r AS (
  SELECT try_cast(dt AS TIMESTAMPTZ) AS slot, id, lotType, lat, lon,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history
  WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')),
p AS (SELECT slot, id, lotType, lat, lon, radians(lat::DOUBLE) AS y, radians(lon::DOUBLE) AS x, max(n) AS n
      FROM r WHERE n IS NOT NULL AND slot IS NOT NULL GROUP BY ALL),
d AS (SELECT q.slot, q.id, q.lotType, q.lat, q.lon, o.id AS other_id, o.lat AS other_lat, o.lon AS other_lon, o.n AS other_available,
             12742 * asin(sqrt(least(1, pow(sin((o.y - q.y) / 2), 2) + cos(q.y) * cos(o.y) * pow(sin((o.x - q.x) / 2), 2)))) AS distance_km
      FROM p q JOIN p o ON q.slot = o.slot AND q.lotType IS NOT DISTINCT FROM o.lotType AND q.id <> o.id
      WHERE q.n < 20 AND o.n >= 20)
SELECT slot, id, lotType, lat, lon,
       row_number() OVER (PARTITION BY slot, id, lotType, lat, lon ORDER BY distance_km, other_id, other_lat, other_lon) AS rank,
       other_id, other_available, distance_km
FROM d QUALIFY rank <= 3
