WITH fresh AS (
    SELECT symbol, trade_type, 'exch' AS exchange, base_asset, quote_asset, contract_type,
           false AS is_leverage, false AS is_stable_pair, 'api' AS source, status, fetched_at
    FROM {{instruments}}
    QUALIFY row_number() OVER (PARTITION BY trade_type, symbol
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT * FROM fresh
UNION ALL SELECT * FROM symbol_catalog WHERE trade_type NOT IN (SELECT trade_type FROM fresh)
