SELECT page_id, is_good, len(files) AS file_count, len(prefixes) AS prefix_count,
       coalesce(list_sum([try_cast(regexp_extract(file, '<Size>(-?[0-9]{1,18})</Size>', 1)
           AS BIGINT)
                          FOR file IN files]), 0)::BIGINT AS total_bytes,
       is_truncated, next_marker
FROM {{pages}} WHERE is_good
UNION ALL BY NAME SELECT page_id, is_good FROM {{pages}} WHERE NOT is_good
