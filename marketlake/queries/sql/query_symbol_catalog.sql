SELECT trade_type, row_number() OVER (PARTITION BY trade_type ORDER BY symbol) AS position, symbol
FROM symbol_catalog
WHERE trade_type = 'cm' AND quote_asset = 'USD' AND contract_type = 'delivery'
   OR is_leverage IS NOT TRUE AND is_stable_pair IS NOT TRUE AND (
          trade_type = 'spot' AND quote_asset IN ('USDT', 'FDUSD')
          OR trade_type = 'um' AND quote_asset = 'USDT' AND contract_type = 'perpetual')
