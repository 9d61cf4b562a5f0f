-- Every non-null payload, republished as a keyless message.
SELECT CAST(NULL AS BLOB) AS key, value FROM feed_messages WHERE value IS NOT NULL
