WITH kept AS (
    SELECT * FROM lake_klines
    WHERE ts_event IS NOT NULL AND open + high + low + close + volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_type, symbol, bar_interval, ts_event
        ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
), targets(bar_interval, target_interval, minutes, bars) AS (
    VALUES ('1m', '15m', 15, 15), ('5m', '15m', 15, 3), ('15m', '4h', 240, 16),
           ('1h', '4h', 240, 4),
           ('1d', '1w', 10080, 7)
)
SELECT trade_type, symbol, bar_interval, target_interval,
       epoch_us(time_bucket(to_minutes(minutes), make_timestamp(ts_event), TIMESTAMP '2024-01-01'))
           AS bucket_start,
       arg_min(open, ts_event) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts_event) AS close, sum(volume) AS volume, count(*) AS bar_count,
       count(*) = min(bars) AS is_complete
FROM kept JOIN targets USING (bar_interval) GROUP BY ALL
