SELECT {{integer tick_time}} AS ts_event, {{number price}} AS price, {{number amount}} AS size,
       nullif(side, '') AS side, nullif(tick_id, '') AS source_specific_id, 'external' AS source,
       exchange, 'spot' AS trade_type, upper(trim(symbol, ' ')) AS symbol, 'trades' AS data_type,
       1706875200000000 AS ingested_at, {{day ts_event}} AS ts_date
FROM external_ticks
WHERE trim(symbol, ' ') <> '' AND exchange <> '' AND ts_event IS NOT NULL
