(SELECT *, {{interval_us}} AS step,
        lead(a) OVER (PARTITION BY trade_type, symbol, bar_interval ORDER BY a) AS b
FROM (SELECT DISTINCT trade_type, symbol, bar_interval, ts_event AS a
      FROM lake_klines WHERE ts_event IS NOT NULL)
WHERE step IS NOT NULL)
