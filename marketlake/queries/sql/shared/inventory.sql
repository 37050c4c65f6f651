(WITH matched AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name,
           regexp_extract(
               path,
               '^(data/(?:(spot)|futures/(um|cm))/(daily|monthly)/(?:'
               || '(klines|indexPriceKlines|markPriceKlines|premiumIndexKlines)/([^/]+)/([^/]+)|'
               || '(aggTrades|trades|fundingRate|bookDepth|bookTicker|metrics|liquidationSnapshot)'
               || '/([^/]+))/)(_filled/)?[^/]+$',
               ['folder', 'spot', 'futures', 'frequency', 'candle_type', 'candle_symbol', 'bars',
                'event_type', 'event_symbol', 'filled']) AS part
    FROM $1
), dated AS (
    SELECT *, regexp_extract(name, '-(\d{4}-\d\d-\d\d)\.(zip|csv)', 1) AS day_text,
           regexp_extract(name, '-(\d{4}-\d\d)\.(zip|csv)', 1) AS month_text
    FROM matched
)
SELECT * EXCLUDE (part, day_text, month_text),
       nullif(part.folder, '') AS series_folder,
       nullif(part.spot || part.futures, '') AS trade_type,
       nullif(part.frequency, '') AS frequency,
       nullif(part.candle_type || part.event_type, '') AS data_type,
       nullif(part.candle_symbol || part.event_symbol, '') AS symbol,
       CASE WHEN part.folder <> '' THEN part.bars END AS bar_interval,
       part.filled <> '' AS is_backfill,
       ends_with(path, '.zip') OR ends_with(path, '.csv') AS is_data,
       try_cast(day_text AS DATE) AS file_day,
       CASE WHEN day_text = '' THEN try_cast(month_text || '-01' AS DATE) END AS file_month
FROM dated)
