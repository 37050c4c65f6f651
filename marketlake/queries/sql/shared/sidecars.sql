(SELECT path[:-10] AS path, modified,
        nullif(regexp_extract(try(decode(content)), '\S+'), '') AS digest
FROM $1
WHERE ends_with(path, '.CHECKSUM'))
