SELECT sku_reported, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM return_receipt_items WHERE sku_reported <> '' GROUP BY sku_reported QUALIFY estimated_rows >= 0.002 * total_rows
