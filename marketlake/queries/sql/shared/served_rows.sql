(WITH stored AS (
    SELECT trade_type, data_type, symbol, bar_interval, ts_event AS id, ts_event, close AS amount,
           volume, source, ingested_at, false AS streamed
    FROM lake_klines
    UNION ALL
    SELECT trade_type, data_type, symbol, bar_interval, trade_id, ts_event, price, size, source,
           ingested_at, false
    FROM lake_trades
    UNION ALL
    SELECT trade_type, data_type, symbol, bar_interval, ts_event, ts_event, funding_rate, NULL,
           source, ingested_at, false
    FROM lake_funding
), live AS (
    SELECT trade_type, 'klines' AS data_type, symbol, bar_interval, ts_event AS id, ts_event, close,
           volume, source
    FROM {{live_klines}}
    UNION ALL
    SELECT trade_type, 'aggTrades', symbol, '', trade_id, ts_event, price, size, source
    FROM {{live_trades}}
    UNION ALL
    SELECT trade_type, 'fundingRate', symbol, '', ts_event, ts_event, funding_rate, NULL, source
    FROM {{live_funding}}
), added AS (
    SELECT *, NULL::BIGINT, true FROM live
    ANTI JOIN (FROM stored WHERE source IN ('archive', 'api_filled'))
        USING (trade_type, data_type, symbol, bar_interval, id)
)
SELECT * FROM stored ANTI JOIN added USING (trade_type, data_type, symbol, bar_interval, id)
UNION ALL FROM added)
