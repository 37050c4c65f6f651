{{integer entry ->> 0}} AS open_time, open_time + {{interval_us}} // 1000 - 1 AS close_time,
{{number entry ->> 1}} AS open, {{number entry ->> 2}} AS high, {{number entry ->> 3}} AS low,
{{number entry ->> 4}} AS close, {{number entry ->> 5}} AS volume, 0::DOUBLE AS quote_volume,
0::BIGINT AS num_trades, 0::DOUBLE AS taker_buy_volume, 0::DOUBLE AS taker_buy_quote_volume
