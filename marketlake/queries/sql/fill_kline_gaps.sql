WITH candles AS (
    SELECT trade_type, symbol, bar_interval, {{integer entry ->> 0}} AS open_time,
           {{number entry ->> 5}} AS volume
    FROM {{entries klines}}
    QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, bar_interval, open_time
                               ORDER BY response_id DESC, position DESC) = 1
), filled AS (
    SELECT gap.trade_type, gap.symbol, gap.bar_interval, start_ms, end_ms,
           count(open_time) AS rows_filled, sum(volume) AS volume
    FROM {{mirror_gaps}} gap
    LEFT JOIN candles ON candles.trade_type = gap.trade_type AND candles.symbol = gap.symbol
        AND candles.bar_interval = gap.bar_interval AND open_time >= start_ms AND open_time < end_ms
    WHERE data_type = 'klines' GROUP BY ALL
)
SELECT *, CASE WHEN rows_filled > 0 THEN 'filled' WHEN EXISTS (
              FROM {{responses klines}} call
              WHERE json_type(document) IS DISTINCT FROM 'ARRAY'
                AND call.trade_type = filled.trade_type AND call.symbol = filled.symbol
                AND call.bar_interval = filled.bar_interval AND call.start_ms < call.end_ms
                AND call.start_ms < filled.end_ms AND call.end_ms > filled.start_ms
          ) THEN 'failed' ELSE 'empty' END AS status
FROM filled
