-- uses: summed_receipts
SELECT receipt_id, return_number, summary_qty, units AS items_qty_sum, ingested_at
FROM summed_receipts WHERE summary_qty IS DISTINCT FROM units
