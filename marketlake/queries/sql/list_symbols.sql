WITH listed AS {{listed_symbols}}
SELECT trade_type, symbol, base_asset, quote_asset,
       CASE WHEN quote_asset IS NULL THEN 'unmatched'
            WHEN contract_type <> 'delivery' AND NOT is_leverage AND NOT is_stable_pair
                 AND (trade_type = 'cm' OR quote_asset = 'USDT') THEN 'matched'
            ELSE 'filtered_out' END AS status
FROM {{split_names listed}}
