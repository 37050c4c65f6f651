SELECT symbol, bar_interval,
       left({{day ts_event}}::VARCHAR, if(bar_interval = '1d', 7, 10)) AS period,
       count(*) AS row_count, count(DISTINCT trade_type) AS market_count, min(ts_event) AS first_ts,
       max(ts_event) AS last_ts, sum(volume) AS volume
FROM lake_klines WHERE ts_event IS NOT NULL GROUP BY ALL
