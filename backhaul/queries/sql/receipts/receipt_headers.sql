-- uses: workbooks, workbook_cells, receipt_items
WITH headers AS (
    SELECT message_id, receipt_id,
           max(cell_text) FILTER (row_no = 1 AND col_no = 3) AS return_number,
           max(cell_text) FILTER (row_no = 3 AND col_no = 2) AS sender_name,
           max(cell_text) FILTER (row_no = 7 AND col_no = 2) AS reason_raw,
           max(cell_text) FILTER (row_no = 9 AND col_no = 2) AS order_reference_raw,
           max(cell_text) FILTER (row_no = 12 AND col_no = 8) AS processed_by,
           max(cell_integer) FILTER (row_no = 10 AND col_no = 2) AS package_count,
           max(cell_integer) FILTER (row_no = 14 AND col_no = 5) AS summary_qty
    FROM workbooks LEFT JOIN workbook_cells USING (message_id) GROUP BY ALL
)
SELECT headers.*, coalesce(total, 0)::BIGINT AS items_qty_sum,
       coalesce(summary_qty = items_qty_sum, false) AS qty_check_ok
FROM headers LEFT JOIN (SELECT message_id, sum(quantity) AS total FROM receipt_items GROUP BY ALL) USING (message_id)
