-- uses: shop_cases, latest_receipts, needed_quotes
WITH calls AS (
    SELECT receipt_id, 'order' AS source, channel, requested_name AS target, enrichment_status = 'error' AS retried
    FROM shop_cases WHERE enrichment_status IS NULL OR enrichment_status = 'error'
    UNION ALL BY NAME
    SELECT receipt_id, 'ticket' AS source, coalesce(goods_received_date, DATE '2026-11-01') - 120 AS searched_from,
           lower(regexp_replace(customer_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS target,
           ticket_snapshot IS NOT NULL AS retried
    FROM return_cases JOIN latest_receipts USING (receipt_id) WHERE ticket_id IS NULL AND target <> ''
    UNION ALL BY NAME
    SELECT receipt_id, 'quote' AS source, channel, order_gid AS target, request_key,
           previous_refund IS NOT NULL AS retried
    FROM needed_quotes
)
SELECT source, channel, target, request_key, searched_from, count(DISTINCT receipt_id) AS case_count,
       count(DISTINCT receipt_id) FILTER (retried) AS retry_cases
FROM calls GROUP BY ALL
