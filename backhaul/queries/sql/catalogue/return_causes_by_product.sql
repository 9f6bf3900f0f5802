-- uses: mapped_items, latest_receipts, reason_lines, reason_mapping_upsert
WITH causes AS (
    SELECT DISTINCT receipt_id, coalesce(cause_category, 'unbekannt') AS cause_category
    FROM latest_receipts
    LEFT JOIN (FROM reason_lines JOIN reason_mapping_upsert ON token = reason_normalized)
        USING (receipt_id, ingested_at)
)
SELECT shop_sku, cause_category, count(DISTINCT receipt_id) AS receipt_count, count(*) AS item_rows,
       sum(received)::BIGINT AS units
FROM mapped_items JOIN causes USING (receipt_id) GROUP BY ALL
