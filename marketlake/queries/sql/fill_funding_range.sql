SELECT trade_type, symbol, {{integer entry ->> 'fundingTime'}} AS funding_time,
       {{day funding_time * 1000}} AS file_date,
       coalesce(entry ->> 'symbol', '') AS reported_symbol,
       coalesce(entry ->> 'fundingRate', '') AS funding_rate,
       coalesce(entry ->> 'markPrice', '') AS mark_price
FROM {{entries fundingRate}}
WHERE trade_type IN ('um', 'cm') AND symbol IS NOT NULL
  AND funding_time >= epoch_ms(TIMESTAMP '2024-01-25')
  AND funding_time < epoch_ms(TIMESTAMP '2024-02-02 08:00:00')
QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, funding_time
                           ORDER BY response_id DESC, position DESC) = 1
