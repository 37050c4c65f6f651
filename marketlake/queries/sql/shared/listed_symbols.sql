(SELECT DISTINCT trade_type, regexp_extract(child, '([^/]+)/*$', 1) AS symbol
FROM (
    SELECT string_split(prefix, '/')[-4] AS trade_type, unnest(prefixes) AS child
    FROM {{pages}}
    WHERE is_good AND regexp_full_match(prefix, 'data/(spot|futures/[uc]m)/daily/klines/')
))
