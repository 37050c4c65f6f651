SELECT * FROM {{live_klines}}
