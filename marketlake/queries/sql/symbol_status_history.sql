WITH observed AS (
    SELECT trade_type, symbol, fetched_at, upper(status) AS status
    FROM {{instruments}}
    QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, fetched_at
                               ORDER BY response_id DESC, position DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY trade_type, symbol ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY trade_type, symbol, status ORDER BY fetched_at)
                  AS run
    FROM observed
)
SELECT trade_type, symbol, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY trade_type, symbol ORDER BY min(fetched_at))
           AS valid_to,
       status, count(*) AS observations
FROM islands GROUP BY trade_type, symbol, status, run
