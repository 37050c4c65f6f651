SELECT symbol, trade_type, max(ts_event) AS latest_ts, {{day latest_ts}} AS latest_date,
       DATE '2024-02-02' - latest_date AS days_stale
FROM lake_klines GROUP BY symbol, trade_type HAVING days_stale > 3
