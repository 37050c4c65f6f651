WITH ranked AS (
    SELECT *, trade_id IS NULL OR row_number() OVER (
                  PARTITION BY trade_type, symbol, data_type, trade_id
                  ORDER BY {{source_rank}}, ingested_at DESC, ts_event DESC NULLS LAST,
                           price DESC NULLS LAST, size DESC NULLS LAST) = 1 AS kept
    FROM lake_trades
)
SELECT trade_type, symbol, data_type, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (kept AND source = 'archive') AS archive_rows,
       sum(size) FILTER (kept) AS total_size, sum(price * size) FILTER (kept) AS notional
FROM ranked GROUP BY ALL
