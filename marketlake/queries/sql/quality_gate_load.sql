WITH times AS (
    SELECT trade_type, symbol, bar_interval, {{epoch open_time}} AS time, count(*) AS copies,
           count(*) FILTER (row_id IN (SELECT row_id FROM {{candle_violations}})) AS bad
    FROM raw_klines GROUP BY ALL
)
SELECT trade_type, symbol, bar_interval, coalesce({{day time}}::VARCHAR, '') AS data_date,
       sum(copies)::BIGINT AS row_count, sum(bad)::BIGINT AS bad_rows,
       count(time) FILTER (copies > 1) AS duplicate_keys,
       bad_rows = 0 AND duplicate_keys = 0 AS passed, if(passed, row_count, 0) AS rows_loaded,
       if(passed, 'loaded', 'validation_failed') AS last_event
FROM times GROUP BY trade_type, symbol, bar_interval, data_date
