(SELECT trade_type, symbol, bar_interval, {{integer k ->> 't'}} * 1000 AS ts_event,
       {{number k ->> 'o'}} AS open, {{number k ->> 'h'}} AS high, {{number k ->> 'l'}} AS low,
       {{number k ->> 'c'}} AS close, {{number k ->> 'v'}} AS volume,
       {{number k ->> 'q'}} AS quote_volume, {{integer k ->> 'n'}} AS trade_count,
       {{number k ->> 'V'}} AS taker_buy_volume, {{number k ->> 'Q'}} AS taker_buy_quote_volume,
       'ws_stream' AS source, {{day ts_event}} AS ts_date
FROM (SELECT *, json_extract(doc, '$.k') AS k FROM {{messages kline}})
WHERE ts_event IS NOT NULL AND bar_interval IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, bar_interval, ts_event
                           ORDER BY {{integer doc ->> 'E'}} DESC NULLS LAST, message_id DESC) = 1)
