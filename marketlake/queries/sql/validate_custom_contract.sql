WITH columns_checked AS (
    SELECT unnest(['exchange', 'symbol', 'tick_id', 'tick_time', 'price', 'amount',
                   'local_tick_time']) AS check_name,
           unnest([exchange, symbol, tick_id, tick_time, price, amount, local_tick_time]) AS given,
           unnest([0, 0, 0, {{integer tick_time}}, {{number price}}, {{number amount}},
                   {{integer local_tick_time}}]) AS parsed
    FROM external_ticks
), rules_checked AS (
    SELECT unnest(['price_positive', 'amount_nonnegative', 'side_known', 'captured_after'])
               AS check_name,
           unnest([{{number price}} > 0, {{number amount}} >= 0, side IN ('buy', 'sell'),
                   {{integer local_tick_time}} >= {{integer tick_time}}]) AS holds
    FROM external_ticks
)
SELECT check_name, if(given IS NULL, 'null', 'type') AS reason, count(*) AS error_count
FROM columns_checked
WHERE if(given IS NULL, check_name <> 'local_tick_time', parsed IS NULL) GROUP BY ALL
UNION ALL
SELECT check_name, if(holds IS NULL, 'rule_error', 'rule_failed'), count(*)
FROM rules_checked WHERE holds IS NOT TRUE GROUP BY ALL
UNION ALL SELECT 'sequence', 'missing_column', 1 WHERE EXISTS (FROM external_ticks)
