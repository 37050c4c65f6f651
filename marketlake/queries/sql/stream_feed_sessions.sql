WITH arrivals AS (
    SELECT DISTINCT message_id, received_at, exchange, trade_type, symbol, channel,
           coalesce(bar_interval, '') AS bar_interval
    FROM stream_messages
), silences AS (
    SELECT *, received_at - lag(received_at) OVER (
        PARTITION BY exchange, trade_type, symbol, channel, bar_interval ORDER BY received_at)
        AS silence
    FROM arrivals
), sessions AS (
    SELECT *, count(*) FILTER (silence > 120000000) OVER (
        PARTITION BY exchange, trade_type, symbol, channel, bar_interval ORDER BY received_at)
        AS outages
    FROM silences
)
SELECT exchange, trade_type, symbol, channel, bar_interval, min(received_at) AS session_start,
       max(received_at) AS session_end, count(*) AS message_count
FROM sessions GROUP BY exchange, trade_type, symbol, channel, bar_interval, outages
