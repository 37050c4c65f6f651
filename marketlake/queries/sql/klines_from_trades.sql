WITH kept AS (
    SELECT * FROM lake_trades
    WHERE ts_event IS NOT NULL AND trade_id IS NOT NULL AND price > 0 AND size > 0
    QUALIFY row_number() OVER (
        PARTITION BY trade_type, symbol, data_type, trade_id
        ORDER BY ingested_at DESC, ts_event DESC, price DESC, size DESC, side DESC NULLS LAST) = 1
)
SELECT trade_type, symbol, data_type, {{hour ts_event}} AS hour_start,
       first(price ORDER BY ts_event, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts_event, trade_id) AS close, sum(size) AS volume,
       sum(price * size) AS quote_volume, count(*) AS trade_count,
       coalesce(sum(size) FILTER (side = 'buy'), 0) AS taker_buy_volume,
       coalesce(sum(size) FILTER (side = 'sell'), 0) AS taker_sell_volume
FROM kept GROUP BY ALL
