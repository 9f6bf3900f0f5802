-- uses: counted_pages
WITH sizes AS (
    SELECT snapshot_date, page, coalesce(json_array_length(page, '$.articles'), 0)::BIGINT AS received,
           coalesce((page ->> 'total_articles')::BIGINT, 0) AS declared
    FROM counted_pages WHERE feed = 'stock'
)
SELECT snapshot_date, count(*) AS page_count, count(*) FILTER (page IS NULL) AS unreadable_pages,
       count(*) FILTER (received < declared) AS short_pages,
       sum(received)::BIGINT AS articles_received, sum(declared)::BIGINT AS articles_declared,
       unreadable_pages = 0 AND short_pages = 0 AND articles_received > 0 AS accepted
FROM sizes GROUP BY snapshot_date
