-- Message payloads decoded into six text columns by exact member name.
SELECT "partition", "offset",
       json_extract_string(decode(value), '$.dt') AS dt,
       json_extract_string(decode(value), '$.id') AS id,
       json_extract_string(decode(value), '$.development') AS development,
       json_extract_string(decode(value), '$.location') AS location,
       json_extract_string(decode(value), '$.availableLots') AS availableLots,
       json_extract_string(decode(value), '$.lotType') AS lotType
FROM feed_messages
