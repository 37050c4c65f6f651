SELECT trade_type, symbol, bar_interval, {{hour ts_event}} AS hour_start, count(*) AS bar_count,
       sum(volume * close) / nullif(sum(volume) FILTER (close IS NOT NULL), 0) AS vwap,
       stddev_samp(close) AS volatility
FROM lake_klines
WHERE ts_event IS NOT NULL AND bar_interval IN ('1s', '1m', '3m', '5m', '15m', '30m') GROUP BY ALL
