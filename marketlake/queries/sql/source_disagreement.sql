SELECT trade_type, symbol, bar_interval, ts_event, count(*) AS version_count,
       count(DISTINCT [open, high, low, close, volume]) AS variant_count,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources, min(close) AS min_close,
       max(close) AS max_close
FROM lake_klines WHERE ts_event IS NOT NULL GROUP BY ALL HAVING variant_count > 1
