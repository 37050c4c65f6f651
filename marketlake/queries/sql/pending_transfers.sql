SELECT path, if(local.size IS NULL, 'absent', 'unfinished') AS reason, remote.size AS remote_size,
       local.size AS local_size
FROM {{series_files remote_files}} remote LEFT JOIN local_files local USING (path)
WHERE local.size IS NULL OR path || '.aria2' IN (SELECT path FROM local_files)
