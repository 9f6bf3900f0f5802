-- uses: ticket_candidates, ticket_selection
SELECT receipt_id, (row_number() OVER (PARTITION BY receipt_id ORDER BY updated_at DESC, c.ticket_id))::INT
           AS candidate_no,
       c.ticket_id, subject, ticket_type, label, created_at, updated_at,
       'https://desk.example/a/tickets/' || c.ticket_id AS url, c.ticket_id = s.ticket_id AS chosen
FROM ticket_candidates c JOIN ticket_selection s USING (receipt_id)
WHERE c.ticket_id IS NOT NULL QUALIFY candidate_no <= 10
