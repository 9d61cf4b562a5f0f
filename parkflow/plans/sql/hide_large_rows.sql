-- History rows with at most 200 free spaces.
SELECT dt, id, development, available, lat, lon
FROM (SELECT *, TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
      FROM lot_history)
WHERE available <= 200
