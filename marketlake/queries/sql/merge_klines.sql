SELECT trade_type, symbol, bar_interval, ts_event, close, volume, source, ingested_at,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN bool_or(row_id IS NULL) OVER candle THEN 'updated'
            ELSE 'inserted' END AS action
FROM (FROM {{candle_batch}} UNION ALL BY NAME FROM lake_klines WHERE ts_event IS NOT NULL)
WINDOW candle AS (PARTITION BY trade_type, symbol, bar_interval, ts_event)
QUALIFY row_number() OVER (candle ORDER BY {{source_rank}}, ingested_at DESC,
    row_id DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
