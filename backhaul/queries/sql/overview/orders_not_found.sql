-- uses: latest_receipts
SELECT receipt_id, channel, order_reference, sender_name
FROM return_cases JOIN latest_receipts USING (receipt_id) WHERE enrichment_status = 'not_found'
