(WITH starts AS (
    SELECT DISTINCT trade_type, data_type, symbol, bar_interval, epoch_ms(day::TIMESTAMP) AS ms
    FROM $1
), bounds AS (
    SELECT trade_type, data_type, symbol, bar_interval, min(ms) AS first_ms, max(ms) AS last_ms
    FROM starts GROUP BY ALL
), ranges AS (
    SELECT * EXCLUDE (ms), ms + 86400000 AS start_ms,
           lead(ms) OVER (PARTITION BY trade_type, data_type, symbol, bar_interval ORDER BY ms)
               AS end_ms,
           'interior' AS kind
    FROM starts WHERE ms IS NOT NULL
    UNION ALL SELECT * EXCLUDE (first_ms, last_ms), 1704283200000, first_ms, 'leading' FROM bounds
    UNION ALL
    SELECT * EXCLUDE (first_ms, last_ms), last_ms + 86400000, 1706875200000, 'trailing' FROM bounds
    UNION ALL
    SELECT * EXCLUDE (first_ms, last_ms), 1704283200000, 1706875200000, 'no_data'
    FROM bounds WHERE first_ms IS NULL
)
SELECT * FROM ranges WHERE start_ms < end_ms)
