(WITH pairs AS (
    SELECT path, zip.modified IS NOT NULL AS has_zip, sidecar.modified IS NOT NULL AS has_sidecar,
           sha256(zip.content) = sidecar.digest AS matches,
           (greatest(epoch_us(zip.modified), epoch_us(sidecar.modified)) + 999999) // 1000000 AS due
    FROM $1 zip FULL JOIN {{sidecars $1}} sidecar USING (path)
    WHERE ends_with(path, '.zip')
), stamps AS (
    SELECT path, max(stamp) AS newest_stamp FROM {{markers $1}} GROUP BY path
)
SELECT *, CASE WHEN has_zip AND has_sidecar THEN due END AS required_stamp,
       CASE WHEN NOT has_zip THEN 'orphan_checksum' WHEN NOT has_sidecar THEN 'orphan_zip'
            WHEN newest_stamp >= due THEN 'skipped' WHEN matches THEN 'verified'
            ELSE 'failed' END AS outcome
FROM {{series_files pairs}} LEFT JOIN stamps USING (path))
