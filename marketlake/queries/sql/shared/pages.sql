(SELECT page_id, listing_id, prefix, marker,
        coalesce(status = 200 AND regexp_matches(
            body, '(?s)^(<\?xml[^>]*>)?\s*<ListBucketResult[ >].*</ListBucketResult>\s*$'), false)
            AS is_good,
        regexp_extract_all(body, '(?s)<Contents>(.*?)</Contents>', 1) AS files,
        regexp_extract_all(body, '(?s)<CommonPrefixes>\s*<Prefix>(.*?)</Prefix>', 1) AS prefixes,
        lower(regexp_extract(body, '<IsTruncated>(.*?)</IsTruncated>', 1)) = 'true' AS is_truncated,
        CASE WHEN is_truncated THEN coalesce(
            nullif(regexp_extract(body, '<NextMarker>(.*?)</NextMarker>', 1), ''),
            prefixes[-1],
            regexp_extract(files[-1], '<Key>(.*?)</Key>', 1)) END AS next_marker
FROM listing_pages)
