-- uses: watched_cases, current_tickets, status_labels
SELECT receipt_id, ticket_id, mail_sent, cases_on_ticket, label,
       CASE WHEN is_done IS NULL THEN 'missing'
            WHEN label IS NOT DISTINCT FROM ticket_status THEN 'unchanged' ELSE 'updated' END AS refresh,
       if(refresh = 'updated', t.updated_at, c.ticket_updated_at) AS ticket_updated_at,
       CASE WHEN is_done IS NOT TRUE THEN 'keep' WHEN NOT mail_sent THEN 'blocked_no_mail'
            WHEN cases_on_ticket > 1 THEN 'blocked_shared_ticket' ELSE 'close' END AS decision
FROM watched_cases c LEFT JOIN current_tickets t USING (ticket_id) LEFT JOIN status_labels USING (ticket_id)
