-- The history as read back from headerless CSV: text trimmed, empty text null.
SELECT nullif(trim(dt), '') AS dt, nullif(trim(id), '') AS id, nullif(trim(development), '') AS development,
       nullif(trim(availableLots), '') AS availableLots, nullif(trim(lat), '') AS lat,
       nullif(trim(lon), '') AS lon, _dt
FROM lot_history
