WITH listed AS {{listed_symbols}}, fresh AS (
    SELECT symbol, trade_type, quote_asset, contract_type, is_leverage, is_stable_pair,
           1706875200000 AS fetched_at, true AS refreshed
    FROM {{split_names listed}}
    WHERE quote_asset IS NOT NULL AND trade_type NOT IN (
        SELECT trade_type FROM symbol_catalog WHERE fetched_at >= 1706875200000 - 3600000)
), catalog AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT symbol, trade_type, quote_asset, contract_type, is_leverage, is_stable_pair, fetched_at,
           false
    FROM symbol_catalog WHERE trade_type NOT IN (SELECT trade_type FROM fresh)
)
SELECT trade_type,
       row_number() OVER (PARTITION BY trade_type ORDER BY symbol, fetched_at) AS position, symbol,
       fetched_at, refreshed
FROM catalog
WHERE trade_type = 'cm' AND quote_asset = 'USD' AND contract_type = 'delivery'
   OR is_leverage IS NOT TRUE AND is_stable_pair IS NOT TRUE AND (
          trade_type = 'spot' AND quote_asset IN ('USDT', 'FDUSD')
          OR trade_type = 'um' AND quote_asset = 'USDT' AND contract_type = 'perpetual')
