-- Every history row once per occurrence (union all of the per-file snapshots).
SELECT dt, id, development, availableLots, lat, lon, _dt FROM lot_history
