-- uses: sku_mapping_upsert
SELECT sku_reported, article_no, match_method, is_ambiguous, resolved_at,
       (SELECT count(*) FROM return_receipt_items i WHERE i.sku_reported = m.sku_reported) AS item_rows
FROM sku_mapping_upsert m WHERE article_no IS NULL OR is_ambiguous
