(WITH quotes AS (
    SELECT DISTINCT message_id, exchange, trade_type, symbol,
           {{integer doc ->> 'E'}} * 1000 AS time,
           {{number doc ->> 'b'}} AS bid, {{number doc ->> 'a'}} AS ask,
           {{number doc ->> 'B'}} AS bids, {{number doc ->> 'A'}} AS asks
    FROM {{messages bookTicker}}
)
SELECT exchange, trade_type, symbol, {{hour time}} AS hour_start, count(*) AS quote_count,
       count(*) FILTER (bid > ask) AS crossed_count,
       avg(20000 * (ask - bid) / (ask + bid)) FILTER (bid <= ask) AS mean_spread_bps,
       avg((bids - asks) / nullif(bids + asks, 0)) FILTER (bid <= ask) AS mean_imbalance
FROM quotes WHERE time IS NOT NULL AND bid > 0 AND ask > 0 AND bids >= 0 AND asks >= 0 GROUP BY ALL)
