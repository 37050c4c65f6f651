WITH stated AS (
    SELECT trade_type, symbol, base_asset AS api_base, quote_asset AS api_quote
    FROM {{instruments}}
    WHERE trade_type IN ('spot', 'um', 'cm') AND base_asset <> '' AND quote_asset <> ''
    QUALIFY row_number() OVER (PARTITION BY trade_type, symbol
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT stated.*, base_asset AS inferred_base, quote_asset AS inferred_quote,
       CASE WHEN base_asset IS NULL THEN 'unparsed'
            WHEN base_asset = api_base AND quote_asset = api_quote THEN 'agree'
            ELSE 'differ' END AS verdict
FROM stated JOIN {{split_names stated}} USING (trade_type, symbol)
