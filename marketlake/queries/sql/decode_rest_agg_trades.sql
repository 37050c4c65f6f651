SELECT response_id, position, trade_type, symbol, coalesce(entry ->> 'a', '') AS agg_trade_id,
       coalesce(entry ->> 'p', '') AS price, coalesce(entry ->> 'q', '') AS quantity,
       coalesce(entry ->> 'f', '') AS first_trade_id, coalesce(entry ->> 'l', '') AS last_trade_id,
       coalesce(entry ->> 'T', '') AS transact_time, coalesce(entry ->> 'm', '') AS is_buyer_maker
FROM {{entries aggTrades}}
