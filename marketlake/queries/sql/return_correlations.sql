WITH closes AS {{hourly_closes}}, returns AS (
    SELECT trade_type, symbol, own.ts_event, ln(own.close / earlier.close) AS value
    FROM closes own JOIN closes earlier USING (trade_type, symbol)
    WHERE own.ts_event = earlier.ts_event + 3600000000
), leaders AS (
    SELECT trade_type, symbol FROM lake_klines WHERE bar_interval = '1h' GROUP BY trade_type, symbol
    QUALIFY row_number() OVER (PARTITION BY trade_type
                               ORDER BY sum(coalesce(trade_count, 0)) DESC, symbol) <= 20
)
SELECT trade_type, ahead.symbol AS leader, other.symbol, count(*) AS hours,
       CASE WHEN min(ahead.value) < max(ahead.value) AND min(other.value) < max(other.value)
            THEN corr(ahead.value, other.value) END AS correlation
FROM (FROM returns SEMI JOIN leaders USING (trade_type, symbol)) ahead
JOIN returns other USING (trade_type, ts_event)
WHERE ahead.symbol <> other.symbol GROUP BY ALL HAVING count(*) >= 24
