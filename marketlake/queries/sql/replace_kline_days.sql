WITH batch AS (
    SELECT * EXCLUDE (row_id), {{day ts_event}} AS ts_date FROM {{candle_batch}}
)
FROM batch
UNION ALL
SELECT trade_type, symbol, bar_interval, ts_event, close, volume, source, ingested_at, ts_date
FROM lake_klines ANTI JOIN batch USING (trade_type, symbol, bar_interval, ts_date)
