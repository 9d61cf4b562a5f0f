-- Rows and distinct sites the default view (20 to 200) shows at each of the 25 slots
-- ending at 2024-03-10T12:00:00Z.
WITH axis AS (
  SELECT strftime(TIMESTAMP '2024-03-10 12:00:00' - INTERVAL 5 MINUTE * k, '%Y-%m-%dT%H:%M:%SZ') AS dt
  FROM range(25) AS t(k)
), h AS (
  SELECT dt, id, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
  FROM lot_history
)
SELECT axis.dt,
       count(h.available) AS n_rows,
       count(DISTINCT h.id) AS n_sites
FROM axis LEFT JOIN h ON h.dt = axis.dt AND h.available BETWEEN 20 AND 200
GROUP BY axis.dt
