WITH listed AS {{listed_symbols}}
SELECT trade_type, symbol, row_number() OVER (PARTITION BY trade_type ORDER BY symbol) AS position
FROM {{split_names listed}}
WHERE quote_asset IS NOT NULL
QUALIFY position <= 10
