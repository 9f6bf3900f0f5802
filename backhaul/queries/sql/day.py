"""DuckDB reference script for the scheduled daily run. It writes its result to the table `day`.

Each step applies a job's statement, named by a placeholder in braces, to the tables as updated by earlier steps.
"""

DAILY_RUN_SQL = """
CREATE TEMP TABLE return_cases AS FROM return_cases;
CREATE TEMP TABLE return_receipts AS FROM return_receipts;
CREATE TEMP TABLE return_receipt_items AS FROM return_receipt_items;
CREATE TEMP TABLE sku_mapping AS {sku_mapping_upsert};

CREATE TEMP TABLE fresh AS FROM ({receipt_triage}) WHERE outcome = 'new';
CREATE TEMP TABLE opened AS {receipt_ingest_live};
DELETE FROM return_cases WHERE receipt_id IN (SELECT receipt_id FROM fresh);
DELETE FROM return_receipt_items WHERE receipt_id IN (SELECT receipt_id FROM fresh);
INSERT INTO return_cases BY NAME
    SELECT * EXCLUDE (case_type, internal_note, received_units, quantity_match) FROM opened;
INSERT INTO return_receipt_items BY NAME
    SELECT receipt_id, item_index, sku_reported, quantity FROM fresh JOIN ({receipt_items}) USING (message_id);
INSERT INTO return_receipts BY NAME
    SELECT receipt_id, goods_received_date FROM fresh JOIN ({receipt_times}) USING (message_id);

UPDATE return_cases c
SET enrichment_status = outcome, order_gid = o.order_gid, customer_email = o.customer_email,
    updated_by = 'anreicherung', order_snapshot = if(outcome = 'ok', row(NULL, NULL, NULL, lines), NULL)
FROM ({order_lookup}) o LEFT JOIN (
    SELECT channel, requested_name, list(
        row(line_gid, sku, quantity, current_quantity, refundable_quantity, estimated_value) ORDER BY line_no) AS lines
    FROM ({order_lines}) GROUP BY ALL) USING (channel, requested_name)
WHERE enrichment_status IS NULL AND c.channel = o.channel
  AND o.requested_name = '#' || split_part(order_reference, '_', 1);

UPDATE return_cases c
SET status = t.status, ticket_id = t.ticket_id, ticket_status = t.ticket_status, updated_by = t.updated_by,
    ticket_snapshot = row(selection_reason, tickets_found, NULL)
FROM ({ticket_sync}) t WHERE c.receipt_id = t.receipt_id;

-- Marking every SKU as manual keeps the refund statement from resolving those that arrived after the mapping.
INSERT INTO sku_mapping BY NAME SELECT DISTINCT sku_reported FROM return_receipt_items WHERE sku_reported <> '';
UPDATE sku_mapping SET match_method = 'manual';
CREATE TEMP TABLE day AS
    SELECT receipt_id, channel, assignee, status, enrichment_status, order_gid, ticket_id, ticket_status,
           ticket_snapshot.selection_reason, r.proposed_refund, refund_status, r.updated_by
    FROM return_cases JOIN ({refund_proposal_run}) r USING (receipt_id);
"""
