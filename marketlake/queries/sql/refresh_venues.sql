SELECT 'exch_' || trade_type AS venue, trade_type, 'exch' AS exchange, 'archive' AS source,
       count(DISTINCT symbol) AS symbol_count, 'klines,aggTrades,trades,fundingRate' AS data_types,
       1706875200000 AS fetched_at
FROM {{markets}} LEFT JOIN symbol_catalog USING (trade_type)
GROUP BY trade_type
