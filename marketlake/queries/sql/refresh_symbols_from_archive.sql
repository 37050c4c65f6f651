WITH listed AS {{listed_symbols}}, fresh AS (
    SELECT symbol, trade_type, 'exch' AS exchange, base_asset, quote_asset, contract_type,
           is_leverage, is_stable_pair, 'archive' AS source, 'trading' AS status,
           1706875200000 AS fetched_at
    FROM {{split_names listed}} WHERE quote_asset IS NOT NULL
)
SELECT * FROM fresh
UNION ALL SELECT * FROM symbol_catalog WHERE trade_type NOT IN (SELECT trade_type FROM fresh)
