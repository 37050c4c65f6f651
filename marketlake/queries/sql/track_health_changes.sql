WITH batch AS (
    SELECT trade_type, symbol, bar_interval, {{epoch open_time}} AS ts_event,
           {{day ts_event}} AS ts_date, {{number open}} AS open, {{number high}} AS high,
           {{number low}} AS low, {{number close}} AS close, {{number volume}} AS volume
    FROM raw_klines WHERE ts_event IS NOT NULL
), loaded AS (
    FROM batch
    UNION ALL BY NAME
    FROM lake_klines ANTI JOIN batch USING (trade_type, symbol, bar_interval, ts_date)
), reports AS (
    SELECT *, false AS is_after FROM {{candle_health lake_klines}}
    UNION ALL SELECT *, true FROM {{candle_health loaded}}
), counts AS (
    SELECT trade_type, symbol, bar_interval, check_name, max(if(is_after, 0, found)) AS count_before,
           max(if(is_after, found, 0)) AS count_after
    FROM reports UNPIVOT (found FOR check_name IN (
        null_prices, zero_volumes, duplicate_timestamps, missing_dates, outlier_rows))
    WHERE found > 0 GROUP BY ALL
)
SELECT counts.*,
       CASE WHEN count_before = 0 THEN 'new' WHEN count_after = 0 THEN 'resolved'
            WHEN count_after > count_before THEN 'worse'
            WHEN count_after < count_before THEN 'better' ELSE 'same' END AS status,
       count(DISTINCT ts_date) AS days_loaded
FROM counts LEFT JOIN batch USING (trade_type, symbol, bar_interval) GROUP BY ALL
