WITH names AS (
    SELECT DISTINCT trade_type, upper(trim(symbol, ' ')) AS symbol
    FROM (SELECT trade_type, symbol FROM symbol_catalog
          UNION SELECT 'spot', symbol FROM external_ticks)
    WHERE trim(symbol, ' ') <> ''
)
SELECT trade_type, symbol,
       base_asset || '/' || quote_asset || CASE trade_type
           WHEN 'spot' THEN '' WHEN 'um' THEN ':' || quote_asset WHEN 'cm' THEN ':' || base_asset
       END AS unified
FROM {{split_names names}}
