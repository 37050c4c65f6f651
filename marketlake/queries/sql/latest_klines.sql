SELECT trade_type, symbol, bar_interval, ts_event, close, volume, ingested_at
FROM lake_klines
QUALIFY row_number() OVER (
    PARTITION BY trade_type, symbol, bar_interval
    ORDER BY ts_event DESC NULLS LAST, ingested_at DESC, close DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
