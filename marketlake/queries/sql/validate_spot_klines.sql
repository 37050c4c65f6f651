SELECT * FROM {{candle_violations}}
WHERE row_id IN (SELECT row_id FROM raw_klines WHERE trade_type = 'spot')
