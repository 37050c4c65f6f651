SELECT symbol, trade_type, source, max(ts_event) AS latest_ts,
       date_diff('hour', make_timestamp(latest_ts), TIMESTAMP '2024-02-02 12:00:00')
           AS staleness_hours
FROM lake_klines GROUP BY symbol, trade_type, source HAVING staleness_hours > 24
