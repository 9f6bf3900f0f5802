-- uses: mail_search, mail_attachments, workbooks
SELECT message_id, received_at, receipt_id,
       CASE WHEN a.outcome <> 'ok' THEN a.outcome
            WHEN receipt_id IS NULL THEN 'unreadable'
            WHEN receipt_id IN (SELECT receipt_id FROM return_receipts) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY receipt_id ORDER BY received_at DESC, message_id) > 1 THEN 'duplicate'
            ELSE 'new' END AS outcome
FROM mail_search JOIN mail_attachments a USING (message_id) LEFT JOIN workbooks USING (message_id)
