WITH plan AS (
    SELECT path, remote.size,
           CASE WHEN local.modified IS NULL THEN 'new'
                WHEN local.modified < remote.modified THEN 'updated' ELSE 'skipped' END AS action
    FROM {{series_files remote_files}} remote LEFT JOIN local_files local USING (path)
)
SELECT path, action, if(action = 'skipped', 0, size) AS bytes_to_copy,
       path IN (SELECT path FROM {{markers local_files}}) AND (action = 'updated'
           OR path || '.CHECKSUM' IN (SELECT path FROM plan WHERE action = 'updated'))
           AS drops_markers
FROM plan
