SELECT trade_type, coalesce(max(fetched_at), 0) AS last_fetched_at,
       1706875200000 - last_fetched_at AS age_ms, age_ms > 3600000 AS is_stale
FROM {{markets}} LEFT JOIN symbol_catalog USING (trade_type)
GROUP BY trade_type
