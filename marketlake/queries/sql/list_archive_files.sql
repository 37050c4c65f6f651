WITH probes AS (
    SELECT DISTINCT prefix || 'file' AS path FROM listing_pages
), newest AS (
    SELECT * FROM {{pages}}
    WHERE prefix IN (SELECT series_folder FROM {{series_files probes}})
    QUALIFY listing_id = max(listing_id) OVER (PARTITION BY prefix)
), failed AS (
    SELECT DISTINCT prefix FROM newest GROUP BY prefix, marker HAVING NOT bool_or(is_good)
), entries AS (
    SELECT prefix, page_id, position, regexp_extract(file, '<Key>(.*?)</Key>', 1) AS path,
           regexp_extract(file, '<Size>(.*?)</Size>', 1) AS size_text,
           regexp_extract(file, '<LastModified>(.{19})(\.\d+)?Z</LastModified>', 1) AS time_text
    FROM (SELECT *, unnest(files) AS file, unnest(range(len(files))) AS position
          FROM newest WHERE is_good AND prefix NOT IN (FROM failed))
)
SELECT prefix, regexp_replace(path, '^.*?/(daily|monthly)/[^/]+/', '') AS relative_path,
       'listed' AS status, {{integer size_text}} AS size,
       strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ') AS modified
FROM entries
WHERE starts_with(path, prefix) AND NOT ends_with(path, '.CHECKSUM')
QUALIFY row_number() OVER (PARTITION BY prefix, path ORDER BY page_id DESC, position DESC) = 1
UNION ALL SELECT prefix, '', 'error', NULL, NULL FROM failed
