-- uses: receipt_triage, channel_classification, receipt_headers, round_robin_assignment
SELECT receipt_id, if(channel = 'lager', 'lagerfall', 'kundenfall') AS case_type, channel, order_reference,
       CASE WHEN channel IN ('shop_a', 'shop_b') THEN NULL
            WHEN channel = 'provider_internal' THEN 'order_unresolved'
            WHEN channel = 'unbekannt' THEN 'not_found'
            ELSE 'not_applicable' END AS enrichment_status,
       nullif(concat_ws(' ',
           CASE WHEN channel = 'provider_internal'
                THEN 'This is the logistics provider''s own order number; look the order up in their system.' END,
           CASE WHEN shipment_no > 1 THEN 'This parcel was shipment ' || shipment_no || ' of its order.' END
       ), '') AS internal_note,
       items_qty_sum AS received_units, 'unknown' AS quantity_match, assignee, 'offen' AS status,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' AS created_at, 'ingest' AS updated_by
FROM receipt_triage JOIN channel_classification USING (message_id) JOIN receipt_headers USING (message_id, receipt_id)
JOIN round_robin_assignment USING (receipt_id)
WHERE outcome = 'new'
