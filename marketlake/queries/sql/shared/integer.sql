try_cast(regexp_extract($1, '^-?[0-9]{1,18}$') AS BIGINT)
