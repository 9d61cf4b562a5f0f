-- Messages whose value is not null and not UTF-8 text of one JSON object.
SELECT "partition", "offset", value
FROM feed_messages
WHERE value IS NOT NULL
  AND coalesce(CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) END, '') <> 'OBJECT'
