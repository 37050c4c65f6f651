SELECT source, symbol, coalesce(data_date, '') AS data_date, event_type,
       replace(strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS event_timestamp,
       message, metadata, 1706875200000 AS ingested_at
FROM lineage_events
