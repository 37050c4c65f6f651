WITH daily AS (
    SELECT symbol, last(close ORDER BY ts_event, ingested_at, close) AS close
    FROM lake_klines WHERE bar_interval = '1h' AND ts_event IS NOT NULL AND close IS NOT NULL
    GROUP BY symbol, trade_type, {{day ts_event}}
)
SELECT symbol, trade_type, avg(close) AS mean_close,
       (SELECT count(*) FROM lake_klines other WHERE other.symbol = own.symbol) AS symbol_rows,
       (SELECT max(close) FROM daily WHERE daily.symbol = own.symbol) AS max_daily_close
FROM lake_klines own GROUP BY symbol, trade_type
