SELECT event_seq, source, symbol, event_type, epoch_us(event_time) AS event_us, data_date, message,
       metadata
FROM lineage_events
WHERE source = 'exch_spot' AND event_type = 'downloaded'
  AND event_time BETWEEN TIMESTAMPTZ '2024-01-02 06:00:00+00'
      AND TIMESTAMPTZ '2024-01-31 06:00:00+00'
