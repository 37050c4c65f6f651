WITH names AS (
    SELECT symbol, regexp_replace(symbol, '_[^_]*$', '') AS rest
    FROM (SELECT symbol FROM symbol_catalog UNION SELECT symbol FROM external_ticks)
    WHERE symbol IS NOT NULL
), quotes AS (
    SELECT unnest(string_split(
        'AUD BNB BTC BUSD CAD DAI ETH EUR GBP JPY SUSD TUSD USD USDC USDT', ' ')) AS quote
), fitted AS (
    SELECT symbol, rest, arg_max(quote, length(quote)) AS suffix
    FROM names LEFT JOIN quotes ON ends_with(rest, quote) AND length(rest) - length(quote) >= 2
    GROUP BY ALL
), cut AS (
    SELECT *, coalesce(suffix, CASE WHEN length(rest) = 7 THEN rest[4:] END) AS quote_asset
    FROM fitted
)
SELECT symbol, left(rest, -length(quote_asset)) AS base_asset, quote_asset,
       CASE WHEN suffix IS NOT NULL THEN 'suffix' WHEN length(rest) = 7 THEN 'length'
            ELSE 'none' END AS method
FROM cut
