-- uses: receipt_triage, receipt_headers, receipt_times, receipt_items, latest_receipts
WITH resent AS (
    SELECT receipt_id, message_id FROM receipt_triage WHERE outcome = 'already_stored'
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY received_at DESC, message_id) = 1
), sides AS (
    SELECT 'stored' AS side, 0 AS item_index, * FROM resent JOIN latest_receipts USING (receipt_id)
    UNION ALL BY NAME SELECT 'stored' AS side, * FROM resent JOIN return_receipt_items USING (receipt_id)
    UNION ALL BY NAME SELECT 'mailed' AS side, * FROM resent JOIN receipt_items USING (message_id)
    UNION ALL BY NAME SELECT 'mailed' AS side, 0 AS item_index, *
        FROM resent JOIN receipt_headers USING (receipt_id, message_id) JOIN receipt_times USING (message_id)
), texts AS (
    SELECT side, receipt_id, item_index, message_id, COLUMNS([
        'return_number', 'sender_name', 'reason_raw', 'processed_by', 'package_count', 'summary_qty',
        'goods_received_date', 'description', 'sku_reported', 'storage_bin', 'quantity', 'condition_flag'])::VARCHAR
    FROM sides
)
SELECT receipt_id, item_index, field, message_id,
       max(text) FILTER (side = 'stored') AS stored_value, max(text) FILTER (side = 'mailed') AS mailed_value
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (side, receipt_id, item_index, message_id)) INTO NAME field VALUE text)
GROUP BY ALL HAVING stored_value IS DISTINCT FROM mailed_value
