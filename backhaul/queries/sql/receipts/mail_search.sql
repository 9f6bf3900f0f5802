-- uses: mime_nodes
WITH headers AS (
    SELECT message_id,
           list_filter(json_extract(node, '$.headers[*]'), lambda h: lower(h ->> 'name') = 'from')[-1]
               ->> 'value' AS sender,
           list_filter(json_extract(node, '$.headers[*]'), lambda h: lower(h ->> 'name') = 'subject')[-1]
               ->> 'value' AS subject,
           coalesce(regexp_extract_all(sender, '<([^<>]*)>', 1)[-1], sender) AS address
    FROM mime_nodes WHERE len(path) = 0
)
SELECT message_id, subject,
       make_timestamptz(CASE WHEN regexp_full_match(internal_date, '[+-]?\d{1,14}')
                             THEN try_cast(internal_date AS BIGINT) * 1000 ELSE 0 END) AS received_at,
       received_at > TIMESTAMPTZ '2026-10-29 00:00:00+00' AS in_live_window,
       received_at > TIMESTAMPTZ '2026-10-02 00:00:00+00' AS in_backfill_window
FROM headers JOIN (SELECT DISTINCT message_id, internal_date FROM mail_messages) USING (message_id)
WHERE lower(regexp_replace(address, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = 'notices@depot.example'
  AND contains(lower(subject), 'return booked:')
  AND message_id IN (SELECT message_id FROM mime_nodes WHERE file_name <> '')
