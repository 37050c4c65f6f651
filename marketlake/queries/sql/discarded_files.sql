WITH checked AS {{verification local_files}}
SELECT path FROM checked WHERE outcome = 'failed'
UNION ALL SELECT path || '.CHECKSUM' FROM checked WHERE outcome IN ('failed', 'orphan_checksum')
