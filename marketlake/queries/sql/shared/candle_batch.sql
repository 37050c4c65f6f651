(SELECT row_id, trade_type, symbol, bar_interval, {{epoch open_time}} AS ts_event,
        {{number close}} AS close, {{number volume}} AS volume, source, received_at AS ingested_at
FROM raw_klines WHERE ts_event IS NOT NULL)
