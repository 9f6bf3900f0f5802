-- uses: raw_cells
SELECT message_id, row_no, col_no, kind,
       CASE kind WHEN 'text' THEN nullif(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
                 WHEN 'number' THEN number_text END AS cell_text,
       CASE WHEN kind <> 'text' THEN number
            WHEN regexp_full_match(cell_text, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
            THEN try_cast(replace(cell_text, ',', '.') AS DOUBLE) END AS cell_number,
       try_cast(trunc(cell_number) AS BIGINT) AS cell_integer
FROM raw_cells
WHERE kind IN ('text', 'number', 'date')
