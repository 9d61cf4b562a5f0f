-- The published document's features as rows: text properties and coordinates with
-- null written as "", available the leading integer of the count.
SELECT coalesce(dt, '') AS dt, coalesce(id, '') AS id, coalesce(development, '') AS development,
       TRY_CAST(regexp_extract(availableLots, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS available,
       coalesce(lon, '') AS lon, coalesce(lat, '') AS lat
FROM lot_history
