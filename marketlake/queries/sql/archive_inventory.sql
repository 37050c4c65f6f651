SELECT path, trade_type, frequency, data_type, symbol, bar_interval,
       CASE WHEN ends_with(path, '.CHECKSUM') THEN 'checksum' WHEN is_data THEN right(path, 3)
            ELSE 'other' END AS file_kind,
       coalesce(file_day, file_month) AS period_start,
       coalesce(file_day, last_day(file_month)) AS period_end, size, series_folder
FROM {{inventory remote_files}}
