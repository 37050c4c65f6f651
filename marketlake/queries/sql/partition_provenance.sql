WITH ordered AS (
    SELECT *, epoch_us(event_time) AS us,
           row_number() OVER (ORDER BY event_time, event_seq) AS step,
           CASE WHEN json_valid(metadata) THEN metadata::JSON END ->> 'row_count' AS stated
    FROM lineage_events
    WHERE data_date <> '' AND event_type IN ('downloaded', 'verified', 'verification_failed',
                                             'validated', 'validation_failed', 'rejected', 'loaded')
), marked AS (
    SELECT *, min(step) FILTER (event_type = 'downloaded')
                  OVER (PARTITION BY source, symbol, data_date) AS first_download
    FROM ordered
)
SELECT source, symbol, data_date, arg_max(event_type, step) AS state,
       count(*) FILTER (event_type = 'downloaded') AS downloads,
       count(*) FILTER (ends_with(event_type, '_failed')) AS failures,
       min(us) FILTER (event_type = 'loaded' AND step > first_download)
           - min(us) FILTER (step = first_download) AS load_delay_us,
       last({{integer stated}} ORDER BY step) FILTER (event_type = 'validated') AS row_count
FROM marked GROUP BY ALL
