-- Markers of zoom levels 8 to 14, each level worked out on its own.
WITH r AS (
  SELECT try_cast(dt AS TIMESTAMPTZ) AS slot, id, lotType, lat, lon,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history
  WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')),
p AS (SELECT slot, lat::DOUBLE AS lat, lon::DOUBLE AS lon, max(n) AS n FROM r
      WHERE n IS NOT NULL AND slot IS NOT NULL GROUP BY slot, id, lotType, r.lat, r.lon),
c AS (SELECT *, (lon + 180) / 360 AS east, (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 AS south FROM p WHERE abs(lat) < 86)
SELECT slot, zoom::INT AS zoom, floor(east * 32 * 2 ** zoom)::BIGINT AS x, floor(south * 32 * 2 ** zoom)::BIGINT AS y,
       count(*) AS places, sum(n)::BIGINT AS available, count(*) FILTER (WHERE n >= 20) AS with_room, avg(lat) AS lat, avg(lon) AS lon
FROM c, range(8, 15) AS z(zoom) WHERE east >= 0 AND east < 1 AND south >= 0 AND south < 1 GROUP BY ALL
