-- Decoded readings (bad messages left out) without lot type Y or a missing lot type.
SELECT * FROM (
SELECT "partition", "offset",
       json_extract_string(txt, '$.dt') AS dt,
       json_extract_string(txt, '$.id') AS id,
       json_extract_string(txt, '$.development') AS development,
       json_extract_string(txt, '$.location') AS location,
       json_extract_string(txt, '$.availableLots') AS availableLots,
       json_extract_string(txt, '$.lotType') AS lotType
FROM (SELECT "partition", "offset", value,
             CASE WHEN json_valid(try(decode(value))) THEN
               CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END END AS txt
      FROM feed_messages)
WHERE value IS NULL OR txt IS NOT NULL
) WHERE lotType IS NOT NULL AND lotType <> 'Y'
