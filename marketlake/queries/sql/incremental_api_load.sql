WITH stored AS (
    SELECT trade_type, symbol, bar_interval, max(ts_event) AS newest FROM lake_klines GROUP BY ALL
), offered AS (
    SELECT *, {{integer entry ->> 0}} * 1000 AS ts_event
    FROM {{entries klines}} WHERE symbol IS NOT NULL AND bar_interval IS NOT NULL
)
SELECT trade_type, symbol, bar_interval, ts_event, {{number entry ->> 4}} AS close,
       {{number entry ->> 5}} AS volume, if(ts_event = newest, 'updated', 'inserted') AS action,
       max(ts_event) OVER (PARTITION BY trade_type, symbol, bar_interval) AS new_cursor
FROM offered LEFT JOIN stored USING (trade_type, symbol, bar_interval)
WHERE ts_event >= coalesce(newest, 0)
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, bar_interval, ts_event
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
