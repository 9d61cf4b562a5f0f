-- Payloads appended at more than one offset of a topic partition.
SELECT topic, "partition", value, count(*) AS n_copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM feed_messages
WHERE value IS NOT NULL
GROUP BY topic, "partition", value
HAVING count(*) > 1
