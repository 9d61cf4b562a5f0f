-- History rows of slot 2024-03-10T08:00:00Z, matched by exact text.
SELECT dt, id, development, availableLots, lat, lon, _dt
FROM lot_history
WHERE dt = '2024-03-10T08:00:00Z'
