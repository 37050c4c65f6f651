SELECT source, symbol, event_seq, event_type, epoch_us(event_time) AS event_us, data_date, message
FROM lineage_events
QUALIFY row_number() OVER (PARTITION BY source, symbol ORDER BY event_time DESC, event_seq) = 1
