SELECT response_id, position, trade_type, symbol, bar_interval,
       {{integer entry ->> 0}} AS open_time, entry ->> 1 AS open, entry ->> 2 AS high,
       entry ->> 3 AS low, entry ->> 4 AS close, entry ->> 5 AS volume,
       {{integer entry ->> 6}} AS close_time, entry ->> 7 AS quote_volume,
       {{integer entry ->> 8}} AS num_trades, entry ->> 9 AS taker_buy_volume,
       entry ->> 10 AS taker_buy_quote_volume
FROM {{entries klines}}
