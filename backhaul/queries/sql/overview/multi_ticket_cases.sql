SELECT receipt_id, ticket_id, ticket_status, ticket_snapshot.tickets_found
FROM return_cases WHERE ticket_snapshot.tickets_found > 1
