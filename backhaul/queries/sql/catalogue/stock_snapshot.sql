-- uses: counted_pages, stock_feed_check
WITH entries AS (
    SELECT snapshot_date, page_no, generate_subscripts(json_extract(page, '$.articles[*]'), 1)::INT AS entry_no,
           unnest(json_extract(page, '$.articles[*]')) AS entry
    FROM counted_pages JOIN stock_feed_check USING (snapshot_date) WHERE feed = 'stock' AND accepted
), counted AS (
    SELECT *, list_transform(
        json_extract(entry, ['amount', 'in_open', 'in_picking', 'in_parked', 'in_partly_shipped', 'open_po_stock']),
        lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT)
                       WHEN json_type(v) = 'DOUBLE' THEN try_cast(trunc(try_cast(v AS DOUBLE)) AS BIGINT) END) AS n
    FROM entries
)
SELECT snapshot_date, page_no, entry_no, entry ->> 'article_no' AS article_no, entry ->> 'order_id' AS shop_sku,
       entry ->> 'description' AS description, entry ->> 'ean' AS ean, n[1] AS amount, n[2] AS in_open,
       n[3] AS in_picking, n[4] AS in_parked, n[5] AS in_partly_shipped, n[6] AS open_po_stock,
       snapshot_date = max(snapshot_date) OVER () AS is_current
FROM counted
