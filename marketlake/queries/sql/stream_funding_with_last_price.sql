WITH marks AS (
    SELECT message_id, exchange, trade_type, symbol, {{integer doc ->> 'E'}} * 1000 AS ts_event,
           {{number coalesce(doc ->> 'p', '0')}} AS mark_price
    FROM {{messages markPrice}} WHERE ts_event IS NOT NULL
), tickers AS (
    SELECT *, {{integer doc ->> 'E'}} * 1000 AS ticker_ts, {{number doc ->> 'c'}} AS last_price
    FROM {{messages ticker}} WHERE last_price IS NOT NULL
)
SELECT marks.*, last_price, ticker_ts
FROM marks LEFT JOIN tickers
  ON tickers.exchange = marks.exchange AND tickers.trade_type = marks.trade_type
 AND tickers.symbol = marks.symbol AND ts_event - ticker_ts BETWEEN 0 AND 60000000
QUALIFY row_number() OVER (PARTITION BY marks.message_id
                           ORDER BY ticker_ts DESC, tickers.message_id DESC) = 1
