-- uses: ticket_choices
SELECT receipt_id, searched_before, ticket_id, label AS ticket_status, updated_at AS ticket_updated_at,
       selection_reason, tickets_found, 'tickets' AS updated_by
FROM ticket_choices WHERE linked_before IS NULL
