-- uses: counted_pages
SELECT snapshot_date, count(*) AS page_count, count(*) FILTER (page IS NULL) AS unreadable_pages,
       coalesce(sum(json_array_length(page, '$.Data')), 0)::BIGINT AS products_received,
       unreadable_pages = 0 AND products_received > 0 AS accepted
FROM counted_pages WHERE feed = 'products' GROUP BY snapshot_date
