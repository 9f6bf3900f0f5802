-- uses: mime_nodes, receipt_triage
WITH readable AS (
    SELECT message_id,
           list_filter(json_extract(node, '$.headers[*]'), lambda h: lower(h ->> 'name') = 'from')[-1]
               ->> 'value' AS sender,
           list_filter(json_extract(node, '$.headers[*]'), lambda h: lower(h ->> 'name') = 'subject')[-1]
               ->> 'value' AS subject,
           coalesce(regexp_extract_all(sender, '<([^<>]*)>', 1)[-1], sender) AS address,
           CASE WHEN lower(regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
                     IS DISTINCT FROM 'notices@depot.example' THEN 'other_sender'
                WHEN contains(lower(subject), 'return booked:') THEN 'no_attachment'
                ELSE 'other_subject' END AS reason
    FROM mime_nodes WHERE len(path) = 0 AND json_type(node) = 'OBJECT'
)
SELECT message_id,
       CASE WHEN t.outcome = 'new' THEN 'ingested'
            WHEN t.outcome = 'duplicate' THEN 'already_stored'
            ELSE coalesce(t.outcome, reason, 'unreadable_payload') END AS outcome,
       if(t.outcome = 'new', t.receipt_id, NULL) AS receipt_id,
       t.outcome IS NOT NULL AND t.receipt_id IS NULL AS quarantined
FROM (SELECT DISTINCT message_id FROM mail_messages)
LEFT JOIN readable USING (message_id) LEFT JOIN receipt_triage t USING (message_id)
