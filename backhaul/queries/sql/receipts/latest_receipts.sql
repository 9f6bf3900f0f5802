SELECT * FROM return_receipts QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at DESC) = 1
