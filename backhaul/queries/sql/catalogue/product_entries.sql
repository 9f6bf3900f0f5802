-- uses: counted_pages, product_feed_check
SELECT snapshot_date, page_no, generate_subscripts(json_extract(page, '$.Data[*]'), 1)::INT AS entry_no,
       unnest(json_extract(page, '$.Data[*]')) AS entry
FROM counted_pages JOIN product_feed_check USING (snapshot_date) WHERE feed = 'products' AND unreadable_pages = 0
