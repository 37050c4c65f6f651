SELECT response_id, position, exchange, trade_type, upper(trim(symbol, ' ')) AS symbol,
       bar_interval,
       {{short_candle}}
FROM {{entries ohlcv}} WHERE close_time IS NOT NULL
