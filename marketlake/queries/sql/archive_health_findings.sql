WITH files AS (
    SELECT * FROM {{series_files local_files}}
    WHERE ends_with(path, '.csv') OR is_data AND NOT is_backfill
), calendar AS (
    SELECT trade_type, frequency, data_type, symbol, bar_interval, list(file_day) AS present,
           unnest(range(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS day
    FROM files GROUP BY trade_type, frequency, data_type, symbol, bar_interval
)
SELECT trade_type, frequency, data_type, symbol, bar_interval, 'missing_day' AS finding,
       day::VARCHAR AS subject
FROM calendar WHERE NOT list_contains(present, day)
UNION ALL
SELECT trade_type, frequency, data_type, symbol, bar_interval, 'corrupt_file', path
FROM files JOIN {{sidecars local_files}} USING (path)
WHERE digest IS DISTINCT FROM sha256(content)
  AND (ends_with(path, '.zip') OR is_backfill AND file_day IS NOT NULL)
