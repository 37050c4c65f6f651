WITH fixed AS (
    SELECT unnest(range(1, 7)) AS place,
           unnest(['source', 'symbol', 'date', 'event_type', 'timestamp', 'message'])
               AS column_name,
           unnest([source, symbol, data_date, event_type, event_time::VARCHAR, message]) AS cell
    FROM (SELECT 1) LEFT JOIN lineage_events ON true
), extra AS (
    SELECT 7 AS place, unnest(json_keys(doc)) AS column_name,
           unnest(json_extract_string(doc, '$.*')) AS cell
    FROM (SELECT CASE WHEN json_valid(metadata) THEN metadata::JSON END AS doc FROM lineage_events)
)
SELECT row_number() OVER (ORDER BY place, column_name) AS position, column_name,
       count(*) FILTER (cell <> '') AS filled_cells,
       (SELECT count(*) FROM lineage_events) AS row_count
FROM (FROM fixed UNION ALL FROM extra WHERE column_name NOT IN (SELECT column_name FROM fixed))
GROUP BY place, column_name
