-- Files whose slot key, read as Singapore time, is before 2024-03-10T09:00:00Z.
SELECT DISTINCT file_path, _dt
FROM lot_history
WHERE _dt IS NOT NULL
  AND timezone('Asia/Singapore', TRY_CAST(try_strptime(_dt, '%Y%m%d_%H%M') AS TIMESTAMP)) < TIMESTAMPTZ '2024-03-10 09:00:00+00'
