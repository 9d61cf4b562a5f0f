-- Every history row with its count: the leading integer of availableLots, else null.
SELECT dt, id, development, availableLots, lat, lon, _dt,
       TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available
FROM lot_history
