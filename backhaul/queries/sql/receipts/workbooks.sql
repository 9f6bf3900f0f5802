-- The readable workbooks.
-- uses: spreadsheet_bytes
SELECT message_id, 'wh|' || regexp_replace(file_name, '\.[^.]*$', '') AS receipt_id,
       (book ->> 'date_mode')::INT AS date_mode, json_array_length(book, '$.sheets')::INT AS sheet_count,
       json_extract(book, '$.sheets[0][*]') AS sheet
FROM (SELECT *, try_cast(try(decode(content)) AS JSON) AS book FROM spreadsheet_bytes)
WHERE json_array_length(book, '$.sheets') > 0
