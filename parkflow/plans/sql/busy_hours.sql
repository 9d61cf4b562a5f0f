WITH r AS (
  SELECT id, lotType, try_cast(replace(replace(dt, 'T', ' '), 'Z', '') AS TIMESTAMP) AS slot,
         try_cast(nullif(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS n
  FROM lot_type_history WHERE regexp_full_match(dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')),
s AS (SELECT id, lotType, slot + INTERVAL 8 HOUR AS here, max(n) AS n FROM r WHERE n IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)
SELECT id, lotType, isodow(here)::INT AS weekday, hour(here)::INT AS hour, count(*) AS slots,
       median(n)::DOUBLE AS typical, avg((n < 20)::INT::DOUBLE) AS full_share
FROM s GROUP BY ALL
