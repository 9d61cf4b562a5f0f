-- History rows whose file is at most 3 hours old at 2024-03-10T12:00:00Z.
SELECT dt, id, development, availableLots, lat, lon, _dt
FROM lot_history
WHERE file_mtime >= TIMESTAMPTZ '2024-03-10 09:00:00+00'
