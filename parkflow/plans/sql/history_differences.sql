-- Readings of the log (good messages, lot type neither missing nor Y) against the stored lines, by number of copies.
WITH m AS (
  SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt FROM feed_messages),
expected AS (
  SELECT json_extract_string(txt, '$.dt') AS dt, json_extract_string(txt, '$.id') AS id,
         json_extract_string(txt, '$.development') AS development, json_extract_string(txt, '$.availableLots') AS availableLots,
         string_split(json_extract_string(txt, '$.location'), ' ')[1] AS lat, string_split(json_extract_string(txt, '$.location'), ' ')[2] AS lon
  FROM m WHERE json_type(txt) = 'OBJECT' AND json_extract_string(txt, '$.lotType') <> 'Y'),
blank(chars) AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
sides AS (
  SELECT *, 1 AS log, 0 AS history FROM expected
  UNION ALL SELECT dt, id, development, availableLots, lat, lon, 0, 1 FROM lot_history),
trimmed AS (
  SELECT nullif(trim(dt, chars), '') AS dt,
         nullif(trim(id, chars), '') AS id,
         nullif(trim(development, chars), '') AS development,
         nullif(trim(availableLots, chars), '') AS availableLots,
         nullif(trim(lat, chars), '') AS lat,
         nullif(trim(lon, chars), '') AS lon,
         log, history
  FROM sides, blank)
SELECT dt, id, development, availableLots, lat, lon, sum(log)::BIGINT AS in_log, sum(history)::BIGINT AS in_history
FROM trimmed GROUP BY ALL HAVING sum(log) <> sum(history)
