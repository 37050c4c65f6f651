(SELECT response_id, position, fetched_at, trade_type, entry ->> 'symbol' AS symbol,
        coalesce(entry ->> 'baseAsset', '') AS base_asset,
        coalesce(entry ->> 'quoteAsset', '') AS quote_asset,
        coalesce(entry ->> 'contractType', '') AS contract_type,
        coalesce(entry ->> 'status', 'trading') AS status
FROM (SELECT response_id, fetched_at, trade_type, unnest(range(len(listed))) AS position,
             unnest(listed) AS entry
      FROM (SELECT *, json_extract(document, '$.symbols[*]') AS listed
            FROM {{responses exchangeInfo}}))
WHERE (entry ->> 'symbol') <> '')
