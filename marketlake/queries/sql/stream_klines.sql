SELECT message_id, exchange, trade_type, symbol, bar_interval, {{integer k ->> 't'}} AS open_time,
       {{integer k ->> 'T'}} AS close_time, {{integer k ->> 'n'}} AS num_trades, k ->> 'o' AS open,
       k ->> 'h' AS high, k ->> 'l' AS low, k ->> 'c' AS close, k ->> 'v' AS volume,
       k ->> 'q' AS quote_volume, k ->> 'V' AS taker_buy_volume, k ->> 'Q' AS taker_buy_quote_volume
FROM (SELECT *, json_extract(doc, '$.k') AS k FROM {{messages kline}})
WHERE json_type(k) = 'OBJECT'
