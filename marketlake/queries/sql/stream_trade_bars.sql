WITH trades AS (
    SELECT DISTINCT exchange, trade_type, symbol, {{integer doc ->> 'a'}} AS id,
           {{integer doc ->> 'T'}} AS time, {{number doc ->> 'p'}} AS price,
           {{number doc ->> 'q'}} AS size
    FROM {{messages aggTrade}}
)
SELECT exchange, trade_type, symbol,
       epoch_us(date_trunc('minute', make_timestamp(time * 1000))) AS minute_start,
       first(price ORDER BY time, id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, id, price) AS close, sum(size) AS volume, count(*) AS trade_count
FROM trades WHERE id IS NOT NULL AND time IS NOT NULL AND price > 0 AND size > 0 GROUP BY ALL
