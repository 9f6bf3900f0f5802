-- Berlin skips or repeats the hour from 02:00, so that hour takes the offset of the one before.
-- uses: workbooks, raw_cells, workbook_cells
WITH readings AS (
    SELECT message_id, row_no, col_no, cell_text,
           CASE WHEN kind = 'date' THEN day_zero + to_milliseconds(round(number * 86400000)::BIGINT)
                WHEN regexp_full_match(cell_text, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(cell_text, '%d.%m.%Y')
                    END AS dated,
           CASE WHEN regexp_full_match(cell_text, '(\d\d?\.\d\d?\.\d{4} |\d{4}-\d\d?-\d\d?T)\d\d?:\d\d?:\d\d?')
                THEN try_strptime(cell_text, ['%d.%m.%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS timed
    FROM raw_cells JOIN workbook_cells USING (message_id, row_no, col_no, kind)
), wall_times AS (
    SELECT message_id, max(coalesce(dated, timed)) FILTER (row_no = 4 AND col_no = 5) AS wall,
           max(dated::DATE) FILTER (row_no = 12 AND col_no = 2) AS goods_received_date
    FROM workbooks LEFT JOIN readings USING (message_id) GROUP BY ALL
)
SELECT message_id, timezone('Europe/Berlin', wall - lead) + lead AS reported_at, goods_received_date
FROM (SELECT *, to_hours(if(hour(wall) = 2, 1, 0)) AS lead FROM wall_times)
