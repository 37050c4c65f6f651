WITH days AS {{lake_days}}
SELECT trade_type, data_type, symbol, bar_interval,
       unnest(range(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_date
FROM days GROUP BY trade_type, data_type, symbol, bar_interval
EXCEPT FROM days
