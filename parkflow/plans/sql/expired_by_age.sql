-- Files modified before 2024-03-10T09:00:00Z (3 hours before 12:00).
SELECT file_path, max(file_mtime) AS file_mtime
FROM lot_history
GROUP BY file_path
HAVING max(file_mtime) < TIMESTAMPTZ '2024-03-10 09:00:00+00'
