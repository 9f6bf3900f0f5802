SELECT receipt_id, count(item_index) AS item_rows, bool_or(channel IS NOT NULL) AS has_case,
       max(greatest(ingested_at, created_at)) AS written_at
FROM return_receipt_items FULL JOIN return_cases USING (receipt_id)
WHERE receipt_id NOT IN (SELECT receipt_id FROM return_receipts) GROUP BY ALL
