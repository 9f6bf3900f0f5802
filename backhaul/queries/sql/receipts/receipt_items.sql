-- uses: workbook_cells
WITH filled_rows AS (
    SELECT message_id, (row_no - 15)::BIGINT AS item_index,
           max(cell_text) FILTER (col_no = 1) AS description, max(cell_text) FILTER (col_no = 2) AS sku_reported,
           max(cell_text) FILTER (col_no = 3) AS storage_bin, max(cell_integer) FILTER (col_no = 4) AS quantity,
           max(cell_text) FILTER (col_no = 5) AS condition_flag
    FROM workbook_cells WHERE row_no >= 16 GROUP BY ALL
)
SELECT * FROM filled_rows
WHERE coalesce(description, sku_reported) IS NOT NULL
QUALIFY item_index = row_number() OVER (PARTITION BY message_id ORDER BY item_index)
