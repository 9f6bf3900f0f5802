SELECT receipt_id, ticket_id, ticket_status, ticket_updated_at
FROM return_cases WHERE status = 'kunde_kontaktiert' AND ticket_updated_at < TIMESTAMPTZ '2026-10-25 00:00:00+00'
