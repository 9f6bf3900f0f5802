-- uses: latest_receipts
SELECT receipt_id, row_number() OVER (ORDER BY goods_received_date DESC NULLS LAST, receipt_id) AS queue_no,
       customer_email, order_reference, goods_received_date, sender_name
FROM return_cases JOIN latest_receipts USING (receipt_id)
WHERE customer_email IS NOT NULL AND ticket_snapshot IS NULL QUALIFY queue_no <= 300
