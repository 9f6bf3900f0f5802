-- uses: mail_search, receipt_headers, receipt_times, receipt_items, workbook_cells
WITH newest AS (
    SELECT *, regexp_split_to_array(coalesce(reason_raw, ''), '[\r\n]') AS lines
    FROM mail_search JOIN receipt_headers USING (message_id) JOIN receipt_times USING (message_id)
    WHERE in_backfill_window
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY received_at DESC, message_id) = 1
), sides AS (
    SELECT message_id, line_no, regexp_extract(line, ':(.*)', 1) AS tail,
           regexp_replace(split_part(line, ':', 1), '[\x{2013}\x{2014}\x{2011}]', '-', 'g') AS head
    FROM (SELECT message_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM newest)
), reasons AS (
    SELECT message_id,
           string_agg(nullif(trim(regexp_replace(lower(head), '[\s\v\x85\pZ]+', ' ', 'g')), ''),
                      ';' ORDER BY line_no) AS tokens,
           string_agg(nullif(regexp_replace(tail, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
                      ' | ' ORDER BY line_no) AS note
    FROM sides GROUP BY ALL
), postcodes AS (
    SELECT message_id, arg_max(regexp_extract(cell_text, '\d+'), row_no) AS postal_code FROM workbook_cells
    WHERE col_no = 2 AND row_no BETWEEN 4 AND 6 AND regexp_full_match(cell_text, '[A-Z]{2}-\d{4,6}[\s\v\x85\pZ]+.+')
    GROUP BY ALL
)
SELECT receipt_id, message_id, return_number, sender_name, postal_code, reported_at, goods_received_date,
       coalesce(tokens, '') AS tokens, note,
       (SELECT count(*) FROM receipt_items i WHERE i.message_id = newest.message_id) AS item_count,
       items_qty_sum, qty_check_ok
FROM newest JOIN reasons USING (message_id) LEFT JOIN postcodes USING (message_id)
