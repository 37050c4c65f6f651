SELECT path, sha256(content) AS actual, digest AS expected, (actual = digest) IS TRUE AS passed,
       CASE WHEN passed THEN '' WHEN sidecar.modified IS NULL THEN 'missing checksum'
            WHEN digest IS NULL THEN 'invalid checksum' ELSE 'checksum mismatch' END AS detail
FROM local_files LEFT JOIN {{sidecars local_files}} sidecar USING (path)
WHERE ends_with(path, '.zip') OR ends_with(path, '.csv')
