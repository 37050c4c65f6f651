SELECT path, trade_type, data_type, symbol, bar_interval,
       if(is_backfill, 'api_filled', 'archive') AS source, file_day AS file_date
FROM {{series_files local_files}}
WHERE is_data AND starts_with(name, symbol || '-')
  AND (data_type = 'fundingRate'
       OR frequency = 'daily' AND data_type IN ('klines', 'aggTrades', 'trades'))
  AND (is_backfill OR file_day IS NULL OR file_day >= TIMESTAMP '2024-01-03 12:00:00')
