WITH decisions AS (
    SELECT epoch_us(unnest(generate_series(
        TIMESTAMP '2023-12-01 12:00:00', TIMESTAMP '2024-02-02 12:00:00', INTERVAL 1 DAY)))
        AS decision_ts
)
SELECT trade_type, symbol, decision_ts, ts_event, close, ingested_at
FROM lake_klines JOIN decisions
    ON ingested_at <= decision_ts AND ts_event + 3600000000 <= decision_ts
WHERE bar_interval = '1h' AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, decision_ts
                           ORDER BY ts_event DESC, ingested_at DESC, close DESC) = 1
