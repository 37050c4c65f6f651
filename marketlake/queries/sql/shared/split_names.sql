(WITH stripped AS (
    SELECT trade_type, symbol, regexp_replace(symbol, '_?SETTLED[0-9]*$', '') AS name FROM $1
), paired AS (
    SELECT *, CASE trade_type WHEN 'spot' THEN name WHEN 'um' THEN split_part(name, '_', 1)
                   WHEN 'cm' THEN regexp_extract(name, '^([^_]+USD)_(PERP|[0-9]+)$', 1) END AS pair
    FROM stripped
), quotes AS (
    SELECT unnest(string_split(
        'AEUR ARS AUD BIDR BKRW BNB BRL BTC BUSD BVND COP CZK DAI DOGE DOT ETH EUR EURI FDUSD GBP '
        || 'GYEN IDR IDRT JPY MXN NGN PAX PLN RLUSD RON RUB SOL TRX TRY TUSD U UAH USD USD1 USDC '
        || 'USDP USDS USDSOLD USDT UST VAI XRP ZAR', ' ')) AS quote
), quoted AS (
    SELECT trade_type, symbol, name, pair,
           CASE WHEN trade_type = 'cm' THEN nullif(right(pair, 3), '')
                WHEN pair IN ('ADAEUR', 'ENAEUR', 'GALAEUR', 'LUNAEUR', 'THETAEUR', 'ARBIDR',
                              'BNBIDR', 'BNBUSD', 'USDTUSD') THEN right(pair, 3)
                ELSE arg_max(quote, length(quote)) END AS quote_asset
    FROM paired LEFT JOIN quotes ON ends_with(pair, quote) AND pair <> quote
    GROUP BY trade_type, symbol, name, pair
)
SELECT trade_type, symbol, left(pair, -length(quote_asset)) AS base_asset, quote_asset,
       CASE WHEN trade_type = 'spot' THEN ''
            WHEN trade_type = 'um' AND contains(name, '_') THEN 'delivery'
            WHEN trade_type = 'cm' AND NOT ends_with(name, '_PERP') THEN 'delivery'
            ELSE 'perpetual' END AS contract_type,
       trade_type = 'spot' AND regexp_matches(base_asset, '(UP|DOWN|BULL|BEAR)$')
           AND base_asset NOT IN ('JUP', 'SYRUP') AS is_leverage,
       trade_type <> 'cm' AND list_has_all(string_split(
           'AEUR BIDR BKRW BUSD BVND DAI EURI FDUSD GYEN IDRT PAX RLUSD SUSD TUSD U USD1 USDC USDP '
           || 'USDS USDSB USDSOLD USDT UST VAI', ' '), [base_asset, quote_asset]) AS is_stable_pair
FROM quoted)
