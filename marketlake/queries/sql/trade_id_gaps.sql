SELECT trade_type, symbol, data_type, trade_id AS after_id, lead(trade_id) OVER ids AS before_id,
       before_id - after_id - 1 AS missing_count, max(ts_event) AS after_ts,
       lead(min(ts_event)) OVER ids AS before_ts
FROM lake_trades WHERE trade_id IS NOT NULL
GROUP BY trade_type, symbol, data_type, trade_id
WINDOW ids AS (PARTITION BY trade_type, symbol, data_type ORDER BY trade_id)
QUALIFY missing_count > 0
