(SELECT path AS marker,
        regexp_extract(path, '^(.*\.zip)(\.[^./]*)?\.verified$', 1) AS path,
        try_cast(regexp_extract(path, '\.zip\.(-?[0-9]{1,18})\.verified$', 1) AS BIGINT) AS stamp
FROM $1
WHERE regexp_matches(path, '\.zip(\.[^./]*)?\.verified$'))
