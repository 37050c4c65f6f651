SELECT trade_type, symbol, bar_interval, count(DISTINCT row_id) AS row_count,
       count(*) FILTER (reason IN ('null', 'type')) AS field_errors,
       count(*) FILTER (starts_with(reason, 'rule')) AS rule_errors, count(reason) AS error_count,
       count(DISTINCT row_id) FILTER (reason IS NOT NULL) AS failed_rows,
       count(reason) = 0 AS passed
FROM raw_klines LEFT JOIN {{candle_violations}} USING (row_id)
WHERE trade_type = 'um' GROUP BY ALL
