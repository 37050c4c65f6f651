(SELECT trade_type, data_type, symbol, bar_interval, ts_date AS day FROM lake_klines
UNION SELECT trade_type, data_type, symbol, bar_interval, ts_date FROM lake_trades
UNION SELECT trade_type, data_type, symbol, bar_interval, ts_date FROM lake_funding)
