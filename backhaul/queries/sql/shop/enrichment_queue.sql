-- uses: shop_cases
SELECT receipt_id, row_number() OVER (ORDER BY created_at, receipt_id) AS queue_no, channel, order_reference,
       requested_name AS order_name, created_at
FROM shop_cases WHERE enrichment_status IS NULL QUALIFY queue_no <= 500
