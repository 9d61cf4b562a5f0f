-- Car parks with 20 to 200 free spaces at slot 2024-03-10T08:00:00Z.
SELECT dt, id, development, available, lat, lon
FROM (SELECT *, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
      FROM lot_history)
WHERE dt = '2024-03-10T08:00:00Z' AND available BETWEEN 20 AND 200
