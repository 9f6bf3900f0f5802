-- The open cases that have a ticket.
SELECT *, EXISTS (SELECT 1 FROM return_actions a
                  WHERE a.receipt_id = c.receipt_id AND action_type = 'email_gesendet' AND success) AS mail_sent,
       (SELECT count(*) FROM return_cases o WHERE o.ticket_id = c.ticket_id) AS cases_on_ticket
FROM return_cases c WHERE status <> 'abgeschlossen' AND ticket_id IS NOT NULL
