SELECT * FROM {{candle_health lake_klines}}
