-- uses: receipt_triage, channel_classification, receipt_headers, receipt_times, receipt_items
SELECT receipt_id, message_id AS source_message_id, received_at AS source_received_at, reported_at, goods_received_date,
       qty_check_ok, (SELECT count(*) FROM receipt_items i WHERE i.message_id = t.message_id) AS item_count, channel,
       'abgeschlossen' AS status, 'vor_tool_start' AS resolution, NULL::VARCHAR AS assignee,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' AS closed_at
FROM receipt_triage t JOIN channel_classification USING (message_id) JOIN receipt_headers USING (message_id, receipt_id)
JOIN receipt_times USING (message_id)
WHERE outcome = 'new' AND received_at > TIMESTAMPTZ '2026-10-02 00:00:00+00'
