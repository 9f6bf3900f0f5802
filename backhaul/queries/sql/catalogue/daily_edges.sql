-- The bill of materials on each day of the catalogue.
-- uses: product_entries, product_snapshot
SELECT snapshot_date, is_current, article_id AS parent_article_id, sku AS parent_sku,
       (part ->> 'ArticleId')::BIGINT AS child_article_id, nullif(part ->> 'SKU', '') AS child_sku,
       trunc((part ->> 'Amount')::DOUBLE)::BIGINT AS amount
FROM (SELECT *, unnest(json_extract(entry, '$.BillOfMaterial[*]')) AS part
      FROM product_snapshot JOIN product_entries USING (snapshot_date, page_no, entry_no))
WHERE article_id IS NOT NULL AND child_article_id IS NOT NULL AND (part ->> 'Amount')::DOUBLE <> 0
