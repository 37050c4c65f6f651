SELECT trade_type, frequency, data_type, bar_interval, count(*) AS total_symbols,
       count(*) FILTER (missing_count = 0) AS healthy_symbols,
       count(*) FILTER (is_stale) AS stale_symbols,
       count(*) FILTER (date_count = 0) AS undated_symbols,
       sum(missing_count)::BIGINT AS total_missing_dates
FROM {{series_coverage}} GROUP BY ALL
