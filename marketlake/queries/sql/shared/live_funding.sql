(SELECT DISTINCT message_id, trade_type, symbol, {{integer doc ->> 'E'}} * 1000 AS ts_event,
       {{number coalesce(doc ->> 'r', '0')}} AS funding_rate,
       {{number coalesce(doc ->> 'p', '0')}} AS mark_price,
       {{number coalesce(doc ->> 'i', '0')}} AS index_price,
       {{number coalesce(doc ->> 'R', '0')}} AS predicted_funding_rate, 'ws_stream' AS source,
       {{day ts_event}} AS ts_date
FROM {{messages markPrice}} WHERE trade_type IN ('um', 'cm') AND ts_event IS NOT NULL)
