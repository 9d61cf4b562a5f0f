-- One coloured GeoJSON feature per history row: the colour interpolates each RGB
-- channel between neighbouring stops, clamped at both ends, rounded half-up.
WITH stops AS (
  SELECT stop_value AS v,
         lead(stop_value) OVER (ORDER BY stop_value) AS v1,
         (instr('0123456789ABCDEF', upper(substr(color, 2, 1))) - 1) * 16 + instr('0123456789ABCDEF', upper(substr(color, 3, 1))) - 1 AS r0,
         (instr('0123456789ABCDEF', upper(substr(color, 4, 1))) - 1) * 16 + instr('0123456789ABCDEF', upper(substr(color, 5, 1))) - 1 AS g0,
         (instr('0123456789ABCDEF', upper(substr(color, 6, 1))) - 1) * 16 + instr('0123456789ABCDEF', upper(substr(color, 7, 1))) - 1 AS b0,
         color
  FROM color_stops
), seg AS (
  SELECT s.v, s.v1, s.r0, s.g0, s.b0, n.r0 AS r1, n.g0 AS g1, n.b0 AS b1
  FROM stops s JOIN stops n ON n.v = s.v1
), ends AS (
  SELECT min(v) AS lo, max(v) AS hi,
         arg_min(color, v) AS first_color, arg_max(color, v) AS last_color
  FROM stops
), h AS (
  SELECT dt, id, development, lat, lon,
         TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
  FROM lot_history
), hc AS (
  SELECT h.*,
         CASE WHEN h.available IS NULL THEN NULL
              WHEN h.available <= (SELECT lo FROM ends) THEN (SELECT first_color FROM ends)
              WHEN h.available >= (SELECT hi FROM ends) THEN (SELECT last_color FROM ends)
              ELSE printf('#%02X%02X%02X',
                     CAST(floor((2 * ((h.available - seg.v) * (seg.r1 - seg.r0) + seg.r0 * (seg.v1 - seg.v)) + (seg.v1 - seg.v)) / (2 * (seg.v1 - seg.v))) AS INTEGER),
                     CAST(floor((2 * ((h.available - seg.v) * (seg.g1 - seg.g0) + seg.g0 * (seg.v1 - seg.v)) + (seg.v1 - seg.v)) / (2 * (seg.v1 - seg.v))) AS INTEGER),
                     CAST(floor((2 * ((h.available - seg.v) * (seg.b1 - seg.b0) + seg.b0 * (seg.v1 - seg.v)) + (seg.v1 - seg.v)) / (2 * (seg.v1 - seg.v))) AS INTEGER))
         END AS color
  FROM h LEFT JOIN seg ON h.available > seg.v AND h.available <= seg.v1
)
SELECT dt, id, available, color,
       '{"type":"Feature","properties":{"dt":' || to_json(coalesce(dt, '')) ||
       ',"id":' || to_json(coalesce(id, '')) ||
       ',"development":' || to_json(coalesce(development, '')) ||
       ',"available":' || coalesce(CAST(available AS VARCHAR), 'null') ||
       ',"color":' || coalesce(to_json(color), 'null') ||
       '},"geometry":{"type":"Point","coordinates":[' || to_json(coalesce(lon, '')) || ',' || to_json(coalesce(lat, '')) || ']}}' AS feature
FROM hc
