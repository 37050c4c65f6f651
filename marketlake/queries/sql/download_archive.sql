WITH plan AS (
    SELECT path, remote.content AS offered, local.content AS held,
           (coalesce(file_day, last_day(file_month)) < TIMESTAMP '2024-01-03 12:00:00') IS NOT TRUE
               AND (local.modified >= remote.modified) IS NOT TRUE AS due
    FROM {{series_files remote_files}} remote LEFT JOIN local_files local USING (path)
), replaced AS (
    SELECT path FROM plan WHERE due AND held IS NOT NULL
), markers AS (
    SELECT path, marker FROM {{markers local_files}}
    WHERE path NOT IN (FROM replaced) AND path || '.CHECKSUM' NOT IN (FROM replaced)
    UNION SELECT path, marker FROM {{markers (FROM plan WHERE due AND offered IS NOT NULL)}}
)
SELECT path,
       CASE WHEN NOT due THEN 'skipped' WHEN offered IS NULL THEN 'failed'
            WHEN held IS NULL THEN 'new' ELSE 'updated' END AS outcome,
       sha256(if(outcome IN ('new', 'updated'), offered, held)) AS sha256,
       (SELECT count(*) FROM markers WHERE markers.path = plan.path) AS markers_left
FROM plan
