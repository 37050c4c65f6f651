WITH offered AS (
    SELECT response_id, position, exchange, trade_type,
           replace(split_part(upper(trim(symbol, ' ')), ':', 1), '/', '') AS symbol,
           {{integer entry ->> 0}} * 1000 AS ts_event, {{number entry ->> 4}} AS venue_close
    FROM {{entries ohlcv}}
    WHERE bar_interval = '1h' AND trade_type IN ('spot', 'um') AND symbol IS NOT NULL
), gaps AS (
    SELECT *, 10000 * abs(venue_close - close) / close AS gap
    FROM offered JOIN {{hourly_closes}} USING (trade_type, symbol, ts_event)
    WHERE venue_close > 0
    QUALIFY row_number() OVER (PARTITION BY exchange, trade_type, symbol, ts_event
                               ORDER BY response_id DESC, position DESC) = 1
)
SELECT exchange, trade_type, symbol, count(*) AS hours, avg(gap) AS mean_gap_bps,
       max(gap) AS max_gap_bps
FROM gaps GROUP BY ALL
