WITH days AS (
    SELECT trade_type, 'klines' AS data_type, symbol, bar_interval, ts_date AS day FROM lake_klines
), gaps AS (
    SELECT *, {{interval_us}} // 1000 AS step FROM {{day_gaps days}} WHERE step IS NOT NULL
), pages AS (
    SELECT *, least(begins + 1000 * step, end_ms) AS ends
    FROM (SELECT *, unnest(range(start_ms, end_ms, 1000 * step)) AS begins FROM gaps)
)
SELECT trade_type, symbol, bar_interval, begins AS start_ms, ends AS end_ms,
       (ends - begins + step - 1) // step AS max_candles,
       (row_number() OVER (ORDER BY ends DESC, trade_type, symbol, bar_interval) - 1) // 120
           AS send_minute
FROM pages
