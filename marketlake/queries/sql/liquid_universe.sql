WITH eligible AS (
    SELECT trade_type, symbol FROM symbol_catalog WHERE quote_asset = 'USDT'
    EXCEPT SELECT trade_type, symbol FROM symbol_catalog WHERE is_leverage OR is_stable_pair
), days AS (
    SELECT trade_type, symbol, {{day ts_event}} AS trade_date,
           floor(last(quote_volume ORDER BY ingested_at, quote_volume))::BIGINT AS turnover
    FROM lake_klines JOIN eligible USING (trade_type, symbol)
    WHERE bar_interval = '1d' AND ts_event IS NOT NULL AND quote_volume IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT trade_type, symbol, own.trade_date, sum(earlier.turnover)::BIGINT AS turnover_7d
    FROM days own JOIN days earlier USING (trade_type, symbol)
    WHERE own.trade_date - earlier.trade_date BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT trade_type, trade_date,
       row_number() OVER (PARTITION BY trade_type, trade_date ORDER BY turnover_7d DESC, symbol)
           AS position,
       symbol, turnover_7d
FROM weeks QUALIFY position <= 10
