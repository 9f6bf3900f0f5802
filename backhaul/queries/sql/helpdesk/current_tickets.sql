SELECT ticket_id, nullif(lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS email,
       subject, ticket_type, status_code, created_at, updated_at,
       count(DISTINCT fetched_at) OVER (PARTITION BY ticket_id) AS poll_count
FROM helpdesk_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC) = 1
