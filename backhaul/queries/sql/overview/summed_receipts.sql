-- uses: latest_receipts
SELECT *, (SELECT coalesce(sum(quantity), 0) FROM return_receipt_items i WHERE i.receipt_id = r.receipt_id)::BIGINT
           AS units
FROM latest_receipts r
