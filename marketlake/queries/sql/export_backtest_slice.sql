SELECT symbol, ts_event, open, high, low, close, volume, source, ingested_at
FROM lake_klines
WHERE trade_type = 'spot' AND bar_interval = '1h'
  AND ts_event >= epoch_us(TIMESTAMP '2024-01-20 06:00:00')
  AND ts_event < epoch_us(TIMESTAMP '2024-02-01 18:00:00')
