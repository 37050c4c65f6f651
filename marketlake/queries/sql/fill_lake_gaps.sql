WITH days AS {{lake_days}}, gaps AS (
    SELECT * EXCLUDE (kind), data_type IN ('klines', 'aggTrades')
               OR data_type = 'fundingRate' AND trade_type != 'spot' AS served
    FROM {{day_gaps days}}
), offered AS (
    SELECT trade_type, endpoint AS data_type, symbol, bar_interval, response_id, position,
           {{integer entry ->> 0}} AS ms, ms AS id, {{number entry ->> 5}} AS amount
    FROM {{entries klines}}
    UNION ALL
    SELECT trade_type, endpoint, symbol, '', response_id, position, {{integer entry ->> 'T'}},
           {{integer entry ->> 'a'}}, {{number entry ->> 'q'}}
    FROM {{entries aggTrades}}
    UNION ALL
    SELECT trade_type, endpoint, symbol, '', response_id, position,
           {{integer entry ->> 'fundingTime'}} AS ms, ms, {{number entry ->> 'fundingRate'}}
    FROM {{entries fundingRate}}
), added AS (
    SELECT * FROM offered JOIN gaps USING (trade_type, data_type, symbol, bar_interval)
    ANTI JOIN (SELECT *, trade_id AS id FROM lake_trades WHERE data_type = 'aggTrades')
        USING (trade_type, data_type, symbol, bar_interval, id)
    WHERE served AND id IS NOT NULL AND ms >= start_ms AND ms < end_ms
    QUALIFY row_number() OVER (PARTITION BY trade_type, data_type, symbol, bar_interval, id
                               ORDER BY response_id DESC, position DESC) = 1
), filled AS (
    SELECT trade_type, data_type, symbol, bar_interval, start_ms, end_ms, served,
           count(id) AS rows_added, max(ms) * 1000 AS last_ts, sum(amount) AS value_sum
    FROM gaps
    LEFT JOIN added USING (trade_type, data_type, symbol, bar_interval, start_ms, end_ms, served)
    GROUP BY ALL
), calls AS (
    FROM {{responses klines}} UNION ALL FROM {{responses aggTrades}}
    UNION ALL FROM {{responses fundingRate}}
)
SELECT * EXCLUDE (served),
       CASE WHEN NOT served THEN 'unsupported' WHEN rows_added > 0 THEN 'filled' WHEN EXISTS (
           FROM calls
           WHERE json_type(document) IS DISTINCT FROM 'ARRAY' AND endpoint = data_type
             AND calls.trade_type = filled.trade_type AND calls.symbol = filled.symbol
             AND if(endpoint = 'klines', calls.bar_interval, '') = filled.bar_interval
             AND calls.start_ms < calls.end_ms
             AND calls.start_ms < filled.end_ms AND calls.end_ms > filled.start_ms
       ) THEN 'failed' ELSE 'empty' END AS status
FROM filled
