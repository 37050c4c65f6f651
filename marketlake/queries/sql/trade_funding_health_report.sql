WITH events AS (
    SELECT rtype AS record_type, trade_type, symbol, ts_event, ts_date
    FROM lake_trades WHERE rtype IN ('agg', 'trade')
    UNION ALL SELECT 'funding', trade_type, symbol, ts_event, ts_date FROM lake_funding
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY record_type, trade_type, symbol, ts_event) AS copy
    FROM events
)
SELECT record_type, trade_type, symbol, count(*) AS row_count,
       count(*) FILTER (copy = 2) AS duplicate_timestamps,
       coalesce(max(ts_date) - min(ts_date) + 1 - count(DISTINCT ts_date), 0) AS missing_dates,
       duplicate_timestamps + missing_dates = 0 AS is_clean
FROM numbered GROUP BY record_type, trade_type, symbol
