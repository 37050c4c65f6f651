(WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_type, symbol, bar_interval, ts_event) AS copy,
           [open, high, low, close] AS prices
    FROM {{z_scores $1}}
)
SELECT trade_type, symbol, bar_interval, count(*) AS row_count,
       sum(len([1 FOR price IN prices IF price IS NULL OR price = 0]))::BIGINT AS null_prices,
       count(*) FILTER (volume IS NULL OR volume = 0) AS zero_volumes,
       count(*) FILTER (copy = 2) AS duplicate_timestamps,
       coalesce(max(ts_date) - min(ts_date) + 1 - count(DISTINCT ts_date), 0) AS missing_dates,
       count(*) FILTER (abs(z_score) > 3) AS outlier_rows,
       null_prices + zero_volumes + duplicate_timestamps + missing_dates + outlier_rows = 0
           AS is_clean
FROM checked GROUP BY trade_type, symbol, bar_interval)
