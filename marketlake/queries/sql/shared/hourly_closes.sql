(SELECT trade_type, symbol, ts_event, close
FROM lake_klines
WHERE bar_interval = '1h' AND ts_event IS NOT NULL AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY trade_type, symbol, ts_event ORDER BY ingested_at DESC, close DESC) = 1)
