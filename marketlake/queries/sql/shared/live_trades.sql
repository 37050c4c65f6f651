(WITH trades AS (
    SELECT *, {{integer doc ->> 'a'}} AS trade_id, {{integer doc ->> 'T'}} * 1000 AS ts_event,
           CASE lower(doc ->> 'm') WHEN 'true' THEN 1 WHEN 'false' THEN 0
                ELSE {{integer doc ->> 'm'}} END AS is_buyer_maker
    FROM {{messages aggTrade}}
)
SELECT trade_type, symbol, trade_id, ts_event, {{number doc ->> 'p'}} AS price,
       {{number doc ->> 'q'}} AS size,
       CASE is_buyer_maker WHEN 1 THEN 'sell' WHEN 0 THEN 'buy' END AS side, is_buyer_maker,
       trade_id AS agg_trade_id, 'agg' AS rtype, 'ws_stream' AS source, {{day ts_event}} AS ts_date
FROM trades WHERE trade_id IS NOT NULL AND ts_event IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, trade_id ORDER BY message_id) = 1)
