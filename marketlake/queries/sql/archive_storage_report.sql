SELECT coalesce(trade_type, '*') AS trade_type, coalesce(data_type, '*') AS data_type,
       count(remote_size) AS remote_count, coalesce(sum(remote_size), 0)::BIGINT AS remote_bytes,
       count(local_size) AS local_count, coalesce(sum(local_size), 0)::BIGINT AS local_bytes,
       coalesce(sum(remote_size) FILTER (due), 0)::BIGINT AS due_bytes,
       count(*) FILTER (remote_size IS NULL) AS local_only_count
FROM (SELECT trade_type, data_type, remote.size AS remote_size, local.size AS local_size,
             (local.modified >= remote.modified) IS NOT TRUE AS due
      FROM {{series_files remote_files}} remote
      FULL JOIN {{series_files local_files}} local USING (path, trade_type, data_type, is_data)
      WHERE is_data) files
GROUP BY ROLLUP (files.trade_type, files.data_type)
