-- uses: workbooks, raw_cells
WITH sizes AS (
    SELECT message_id, len(sheet)::INT AS row_count, coalesce(max(col_no), 0) AS col_count
    FROM workbooks LEFT JOIN raw_cells USING (message_id) GROUP BY ALL
), sheet_rows AS (
    SELECT *, unnest(generate_series(1, row_count)) AS row_no FROM sizes
), row_texts AS (
    SELECT message_id, row_no, string_agg(coalesce(CASE kind
               WHEN 'text' THEN to_json(coalesce(text, ''))::VARCHAR
               WHEN 'number' THEN number_text
               WHEN 'date' THEN strftime(day_zero + to_seconds(round(number * 86400)), '"%Y-%m-%dT%H:%M:%S"')
           END, '""'), ',' ORDER BY col_no) AS row_text
    FROM (SELECT *, unnest(generate_series(1, col_count)) AS col_no FROM sheet_rows)
    LEFT JOIN raw_cells USING (message_id, row_no, col_no) GROUP BY ALL
), sheet_texts AS (
    SELECT message_id, string_agg(concat('[', row_text, ']'), ',' ORDER BY row_no) AS sheet_text
    FROM sheet_rows LEFT JOIN row_texts USING (message_id, row_no) GROUP BY ALL
)
SELECT sizes.*, concat('[', sheet_text, ']') AS cells_json FROM sizes LEFT JOIN sheet_texts USING (message_id)
