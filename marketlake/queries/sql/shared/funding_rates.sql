(SELECT trade_type, symbol, ts_event, funding_rate
FROM lake_funding
WHERE ts_event IS NOT NULL AND funding_rate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_type, symbol, ts_event ORDER BY ingested_at DESC, funding_rate DESC) = 1)
