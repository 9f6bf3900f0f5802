-- Every cell of the first sheets, with the day from which its workbook counts dates.
-- uses: workbooks
WITH sheet_rows AS (
    SELECT message_id, date_mode, generate_subscripts(sheet, 1) AS row_no, json_extract(unnest(sheet), '$[*]') AS cells
    FROM workbooks
)
SELECT message_id, row_no::INT AS row_no, col_no::INT AS col_no,
       cell ->> 'kind' AS kind, cell ->> 'text' AS text, (cell ->> 'number')::DOUBLE AS number,
       CASE WHEN number = 0 THEN '0'
            WHEN number::VARCHAR NOT LIKE '%e%' THEN regexp_replace(number::VARCHAR, '\.0$', '')
            WHEN abs(number) > 1 THEN number::VARCHAR::DECIMAL(38, 0)::VARCHAR
            ELSE rtrim(number::VARCHAR::DECIMAL(38, 37)::VARCHAR, '0') END AS number_text,
       CASE WHEN date_mode = 1 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END AS day_zero
FROM (SELECT *, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell FROM sheet_rows)
