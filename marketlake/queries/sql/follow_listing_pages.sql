WITH RECURSIVE used AS (
    SELECT * FROM {{pages}} WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY listing_id, prefix, marker ORDER BY page_id DESC) = 1
), walk AS (
    SELECT listing_id, prefix, is_truncated, next_marker, [page_id] AS visited,
           len(files) + len(prefixes) AS entries
    FROM used WHERE marker IS NULL
    UNION ALL
    SELECT listing_id, prefix, used.is_truncated, used.next_marker, list_append(visited, page_id),
           entries + len(files) + len(prefixes)
    FROM walk JOIN used USING (listing_id, prefix)
    WHERE used.marker = walk.next_marker AND NOT list_contains(visited, page_id)
), ends AS (
    SELECT * FROM walk
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY listing_id, prefix)
)
SELECT listing_id, prefix, if(NOT is_truncated, 'complete', 'broken') AS status,
       coalesce(len(visited), 0) AS pages_followed, coalesce(entries, 0) AS entry_count,
       coalesce(pages, 0) - pages_followed AS pages_unreached, next_marker AS resume_marker
FROM (SELECT DISTINCT listing_id, prefix FROM listing_pages)
LEFT JOIN ends USING (listing_id, prefix)
LEFT JOIN (SELECT listing_id, prefix, count(*) AS pages FROM used GROUP BY ALL)
    USING (listing_id, prefix)
