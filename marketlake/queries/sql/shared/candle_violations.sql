(WITH fields AS (
    FROM raw_klines UNPIVOT INCLUDE NULLS (bad_value FOR check_name IN (
        open_time, open, high, low, close, volume, close_time, quote_volume, num_trades,
        taker_buy_volume, taker_buy_quote_volume))
), parsed AS (
    SELECT row_id, trade_type, {{number open}} AS o, {{number high}} AS h, {{number low}} AS l,
           {{number close}} AS c, o > 0 AS open_positive, c > 0 AS close_positive,
           h >= o AS high_ge_open, h >= c AS high_ge_close, l <= o AS low_le_open,
           l <= c AS low_le_close, l <= h AS low_le_high,
           {{number volume}} >= 0 AS volume_nonnegative,
           {{number quote_volume}} >= 0 AS quote_volume_nonnegative,
           {{integer close_time}} > {{integer open_time}} AS close_after_open
    FROM raw_klines
), rules AS (
    FROM parsed UNPIVOT INCLUDE NULLS (holds FOR check_name IN (
        open_positive, close_positive, high_ge_open, high_ge_close, low_le_open, low_le_close,
        low_le_high, volume_nonnegative, quote_volume_nonnegative, close_after_open))
)
SELECT row_id, check_name, if(bad_value IS NULL, 'null', 'type') AS reason, bad_value
FROM fields
WHERE if(check_name IN ('open_time', 'close_time', 'num_trades'),
         {{integer bad_value}} IS NULL, {{number bad_value}} IS NULL)
UNION ALL
SELECT row_id, check_name, if(holds IS NULL, 'rule_error', 'rule_failed'), NULL
FROM rules
WHERE holds IS NOT TRUE AND (trade_type = 'spot' OR check_name IN (
    'open_positive', 'close_positive', 'low_le_high', 'volume_nonnegative')))
