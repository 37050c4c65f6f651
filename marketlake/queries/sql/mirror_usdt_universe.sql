WITH offered AS (
    SELECT * FROM {{series_files remote_files}}
    WHERE trade_type || '/' || frequency || '/' || data_type
          IN ('spot/daily/klines', 'um/daily/klines', 'um/monthly/fundingRate')
), plan AS (
    SELECT offered.*, (local.modified >= offered.modified) IS NOT TRUE AS due,
           local.modified IS NOT NULL AS held
    FROM offered
    JOIN {{split_names offered}} USING (trade_type, symbol)
    LEFT JOIN local_files local USING (path)
    WHERE quote_asset = 'USDT' AND NOT is_leverage AND NOT is_stable_pair
      AND contract_type <> 'delivery'
), copied AS (
    SELECT path, TIMESTAMPTZ '2024-02-02 12:00:00+00' AS modified, content
    FROM plan WHERE due AND content IS NOT NULL
), outdated AS (
    SELECT marker FROM {{markers local_files}}
    WHERE path IN (SELECT regexp_replace(path, '\.CHECKSUM$', '') FROM plan WHERE due AND held)
), mirrored AS (
    FROM copied
    UNION ALL SELECT path, modified, content FROM local_files
    WHERE path NOT IN (SELECT path FROM copied) AND path NOT IN (FROM outdated)
), steps AS (
    SELECT trade_type, frequency, data_type, symbol, bar_interval, due, content FROM plan
    UNION ALL BY NAME
    SELECT trade_type, frequency, data_type, symbol, bar_interval, outcome
    FROM {{verification mirrored}}
)
SELECT trade_type, frequency, data_type, symbol, bar_interval, count(due) AS total_remote,
       count(*) FILTER (due AND content IS NOT NULL) AS downloaded,
       count(*) FILTER (due AND content IS NULL) AS download_failed,
       count(*) FILTER (outcome = 'verified') AS verified,
       count(*) FILTER (outcome = 'failed') AS verify_failed,
       count(*) FILTER (outcome = 'skipped') AS verify_skipped,
       count(*) FILTER (outcome = 'orphan_zip') AS orphan_zips,
       count(*) FILTER (outcome = 'orphan_checksum') AS orphan_checksums,
       verified + verify_failed + verify_skipped + orphan_zips AS total_zips
FROM steps GROUP BY trade_type, frequency, data_type, symbol, bar_interval HAVING total_remote > 0
