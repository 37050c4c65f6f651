WITH served AS (
    SELECT *, {{hour ts_event}} AS hour_start FROM {{served_rows}} WHERE ts_event IS NOT NULL
), candles AS (
    SELECT trade_type, symbol, hour_start, count(*) AS bars, count(*) FILTER (streamed) AS new_bars,
           sum(volume * amount) / nullif(sum(volume) FILTER (amount IS NOT NULL), 0) AS vwap,
           stddev_samp(amount) AS volatility
    FROM served WHERE data_type = 'klines' AND bar_interval = '1m' GROUP BY ALL
), trades AS (
    SELECT trade_type, symbol, hour_start, count(*) AS deals, sum(volume) AS trade_volume,
           count(*) FILTER (streamed) AS new_deals
    FROM served WHERE data_type = 'aggTrades' GROUP BY ALL
), quotes AS (
    FROM {{hourly_quotes}} WHERE exchange = 'exch'
)
SELECT trade_type, symbol, hour_start, coalesce(bars, 0) AS bar_count, vwap, volatility,
       coalesce(deals, 0) AS trade_count, trade_volume,
       coalesce(new_bars, 0) + coalesce(new_deals, 0) AS streamed_rows,
       coalesce(quote_count, 0) AS quote_count, mean_spread_bps, mean_imbalance
FROM candles
FULL JOIN trades USING (trade_type, symbol, hour_start)
FULL JOIN quotes USING (trade_type, symbol, hour_start)
