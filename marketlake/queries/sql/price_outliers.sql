SELECT trade_type, symbol, bar_interval, ts_event, close, z_score
FROM {{z_scores lake_klines}} WHERE abs(z_score) > 3
