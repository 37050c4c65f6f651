SELECT path, outcome, outcome IN ('verified', 'skipped', 'orphan_zip') AS zip_kept,
       outcome IN ('verified', 'skipped') AS sidecar_kept,
       CASE outcome WHEN 'skipped' THEN newest_stamp
                    WHEN 'verified' THEN greatest(1706875200, required_stamp) END AS marker_stamp
FROM {{verification local_files}}
