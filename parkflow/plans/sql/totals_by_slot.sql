-- Per stored slot text: rows, distinct sites, total free spaces (leading integers of the
-- count text) and rows whose count has no leading integer.
WITH h AS (
  SELECT dt, id, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
  FROM lot_history
)
SELECT dt, count(*) AS n_rows, count(DISTINCT id) AS n_sites,
       CAST(coalesce(sum(available), 0) AS BIGINT) AS total_available,
       CAST(sum(CASE WHEN available IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unreadable
FROM h
GROUP BY dt
