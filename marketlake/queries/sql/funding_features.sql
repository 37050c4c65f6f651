WITH events AS (
    SELECT *, count(*) OVER week AS events_7d, avg(funding_rate) OVER week AS mean_rate_7d
    FROM {{funding_rates}}
    WINDOW week AS (PARTITION BY trade_type, symbol ORDER BY ts_event RANGE 604799999999 PRECEDING)
)
SELECT events.*, candle.ts_event AS candle_ts, close AS last_close,
       funding_rate * close AS payment_per_unit
FROM events LEFT JOIN {{hourly_closes}} candle
  ON candle.trade_type = events.trade_type AND candle.symbol = events.symbol
 AND events.ts_event - candle.ts_event BETWEEN 3600000000 AND 90000000000
QUALIFY row_number() OVER (PARTITION BY events.trade_type, events.symbol, events.ts_event
                           ORDER BY candle.ts_event DESC) = 1
