SELECT source, exchange, symbol, {{day ts_event}} AS event_date, count(*) AS row_count,
       count(trade_id) AS with_trade_id, count(tick_id) AS with_source_id, sum(size) AS total_size
FROM (FROM lake_trades
      UNION ALL BY NAME
      SELECT 'external' AS source, exchange, symbol, {{integer tick_time}} AS ts_event,
             {{number amount}} AS size, tick_id
      FROM external_ticks)
GROUP BY ALL
