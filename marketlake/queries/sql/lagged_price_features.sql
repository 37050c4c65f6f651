WITH closes AS {{hourly_closes}}, pairs AS (
    SELECT own.*, other.close AS other, own.ts_event - other.ts_event AS age
    FROM closes own JOIN closes other USING (trade_type, symbol)
    WHERE age BETWEEN -3600000000 AND 86400000000
)
SELECT trade_type, symbol, ts_event, close,
       close / max(other) FILTER (age = 3600000000) - 1 AS return_1h,
       close / max(other) FILTER (age = 86400000000) - 1 AS return_24h,
       count(*) FILTER (age >= 0 AND age < 86400000000) AS bars_24h,
       avg(other) FILTER (age >= 0 AND age < 86400000000) AS mean_24h,
       stddev_samp(other) FILTER (age >= 0 AND age < 86400000000) AS deviation_24h,
       max(other) FILTER (age = -3600000000) / close - 1 AS next_return
FROM pairs GROUP BY trade_type, symbol, ts_event, close
