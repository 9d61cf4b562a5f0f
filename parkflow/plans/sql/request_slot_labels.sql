-- Labels of each request's slot in the request's time zone; null zone gives nulls.
SELECT request_id,
       strftime(local, '%a') AS weekday,
       CAST(day(local) AS VARCHAR) AS day,
       strftime(local, '%B') AS month,
       strftime(local, '%I') AS hour,
       strftime(local, '%M') AS minute,
       strftime(local, '%p') AS ampm
FROM (SELECT request_id,
             CASE WHEN tz IS NOT NULL THEN timezone(tz, to_timestamp(floor(slot_ms / 1000))) END AS local
      FROM view_requests)
