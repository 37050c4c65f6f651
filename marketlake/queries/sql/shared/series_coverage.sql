(WITH files AS (
    SELECT file.*, sidecar.path IS NOT NULL AS has_sidecar, sidecar.digest,
           ends_with(file.path, '.zip') AND NOT is_backfill AS is_zip,
           ends_with(file.path, '.csv') AS is_csv
    FROM {{series_files local_files}} file
    LEFT JOIN {{sidecars local_files}} sidecar ON file.path = sidecar.path
), totals AS (
    SELECT trade_type, frequency, data_type, symbol, bar_interval,
           count(*) FILTER (is_zip) AS zip_count,
           count(*) FILTER (is_zip AND has_sidecar) AS with_checksum,
           count(*) FILTER ((is_zip OR is_csv AND is_backfill AND file_day IS NOT NULL)
               AND has_sidecar AND digest IS DISTINCT FROM sha256(content)) AS corrupt_count,
           coalesce(sum(size) FILTER (is_zip OR is_csv), 0)::BIGINT AS total_bytes,
           count(DISTINCT file_day) FILTER (is_zip OR is_csv) AS date_count,
           min(file_day) FILTER (is_zip OR is_csv) AS first_date,
           max(file_day) FILTER (is_zip OR is_csv) AS latest_date
    FROM files GROUP BY ALL
)
SELECT * EXCLUDE (first_date), coalesce(DATE '2024-02-02' - latest_date, 0) AS days_since_latest,
       days_since_latest > 3 AS is_stale,
       coalesce(latest_date - first_date + 1 - date_count, 0) + is_stale::BIGINT AS missing_count
FROM totals)
