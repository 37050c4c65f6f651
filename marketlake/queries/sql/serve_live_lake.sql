SELECT trade_type, data_type, symbol, bar_interval, count(*) OVER series AS row_count,
       count(*) FILTER (streamed) OVER series AS streamed_rows,
       sum(volume) OVER series AS total_volume, ts_event AS latest_ts, amount AS latest_value,
       source AS latest_source
FROM {{served_rows}}
WINDOW series AS (PARTITION BY trade_type, data_type, symbol, bar_interval)
QUALIFY row_number() OVER (
    PARTITION BY trade_type, data_type, symbol, bar_interval
    ORDER BY ts_event DESC NULLS LAST, streamed DESC, ingested_at DESC NULLS LAST,
             amount DESC NULLS LAST, source DESC) = 1
