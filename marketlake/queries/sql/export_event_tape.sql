WITH versions AS (
    SELECT trade_type, symbol, 'candle' AS kind, bar_interval, NULL::BIGINT AS trade_id, ts_event,
           if(bar_interval IN ('1M', '1mo'), epoch_us(make_timestamp(ts_event) + to_months(1)),
              ts_event + {{interval_us}}) AS replay_ts,
           close AS value, volume AS quantity, ingested_at
    FROM lake_klines
    UNION ALL
    SELECT trade_type, symbol, 'funding', '', NULL, ts_event, ts_event, funding_rate, NULL,
           ingested_at
    FROM lake_funding
    UNION ALL
    SELECT trade_type, symbol, 'trade', '', trade_id, ts_event, ts_event, price, size, ingested_at
    FROM lake_trades WHERE data_type = 'aggTrades' AND trade_id IS NOT NULL
), kept AS (
    FROM versions WHERE replay_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_type, symbol, kind, bar_interval, if(kind = 'trade', trade_id, ts_event)
        ORDER BY ingested_at DESC, ts_event DESC, value DESC NULLS LAST, quantity DESC NULLS LAST
    ) = 1
)
SELECT trade_type, symbol,
       row_number() OVER (PARTITION BY trade_type, symbol
                          ORDER BY replay_ts, kind, bar_interval, trade_id, ts_event) AS position,
       replay_ts, kind, bar_interval, trade_id, value, quantity
FROM kept
