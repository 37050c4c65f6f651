SELECT trade_type, frequency, data_type, symbol, bar_interval, count(*) AS file_count,
       sum(octet_length(content))::BIGINT AS bytes
FROM {{series_files local_files}} GROUP BY ALL
