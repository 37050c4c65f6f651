(SELECT *, CASE WHEN min(close) OVER series < max(close) OVER series
                THEN (close - avg(close) OVER series) / stddev_samp(close) OVER series
                END AS z_score
FROM $1
WINDOW series AS (PARTITION BY trade_type, symbol, bar_interval))
