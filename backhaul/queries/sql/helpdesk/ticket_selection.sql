-- uses: ticket_choices
SELECT receipt_id, searched_from, tickets_found, selection_reason, ticket_id FROM ticket_choices
WHERE NOT searched_before
