SELECT CASE WHEN grouping(event_type) = 0 THEN 'event_type' WHEN grouping(source) = 0 THEN 'source'
            WHEN grouping(symbol) = 0 THEN 'symbol' ELSE 'total' END AS dimension,
       coalesce(event_type, source, symbol, '') AS member, count(*) AS event_count,
       count(DISTINCT symbol) AS symbol_count
FROM lineage_events GROUP BY GROUPING SETS ((), (event_type), (source), (symbol))
