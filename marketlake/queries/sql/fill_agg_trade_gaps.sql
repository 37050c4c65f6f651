WITH offered AS (
    SELECT * EXCLUDE (start_ms, end_ms), {{integer entry ->> 'a'}} AS agg_trade_id,
           {{integer entry ->> 'T'}} AS transact_time
    FROM {{entries aggTrades}}
)
SELECT trade_type, symbol, agg_trade_id, transact_time, {{day transact_time * 1000}} AS file_date,
       coalesce(entry ->> 'p', '') AS price, coalesce(entry ->> 'q', '') AS quantity,
       coalesce(entry ->> 'f', '') AS first_trade_id, coalesce(entry ->> 'l', '') AS last_trade_id,
       coalesce(entry ->> 'm', '') AS is_buyer_maker
FROM offered JOIN {{mirror_gaps}} USING (trade_type, symbol)
WHERE data_type = 'aggTrades' AND agg_trade_id IS NOT NULL
  AND transact_time >= start_ms AND transact_time < end_ms
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, agg_trade_id
                           ORDER BY response_id DESC, position DESC) = 1
