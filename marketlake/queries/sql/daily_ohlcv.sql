SELECT {{day ts_event}} AS trade_date, symbol, trade_type,
       first(open ORDER BY ts_event, ingested_at DESC, open DESC) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY ts_event, ingested_at, close) FILTER (close IS NOT NULL) AS close,
       sum(volume) AS volume
FROM lake_klines WHERE bar_interval = '1h' AND ts_event IS NOT NULL GROUP BY ALL
