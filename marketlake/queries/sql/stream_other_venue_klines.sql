SELECT message_id, position, exchange, trade_type, symbol, bar_interval, {{short_candle}}
FROM (SELECT *, unnest(range(len(listed))) AS position, unnest(listed) AS entry
      FROM (SELECT *, json_extract(doc, '$[*]') AS listed FROM {{messages ohlcv}}))
WHERE close_time IS NOT NULL
