SELECT response_id, position, trade_type, symbol,
       coalesce(entry ->> 'symbol', '') AS reported_symbol,
       coalesce(entry ->> 'fundingTime', '') AS funding_time,
       coalesce(entry ->> 'fundingRate', '') AS funding_rate,
       coalesce(entry ->> 'markPrice', '') AS mark_price
FROM {{entries fundingRate}}
