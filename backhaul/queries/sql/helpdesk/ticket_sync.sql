-- uses: ticket_status_refresh, ticket_choices
SELECT receipt_id, if(decision = 'close', 'abgeschlossen', status) AS status, resolution,
       if(decision = 'close', TIMESTAMPTZ '2026-11-01 00:00:00+00', closed_at) AS closed_at,
       if(decision = 'close', NULL, waiting_since) AS waiting_since,
       if(searched, s.ticket_id, c.ticket_id) AS ticket_id,
       CASE WHEN searched THEN s.label WHEN refresh = 'updated' THEN r.label ELSE ticket_status END AS ticket_status,
       CASE WHEN searched THEN s.updated_at WHEN refresh = 'updated' THEN r.ticket_updated_at
            ELSE c.ticket_updated_at END AS ticket_updated_at,
       if(searched, s.selection_reason, ticket_snapshot.selection_reason) AS selection_reason,
       if(searched, s.tickets_found, ticket_snapshot.tickets_found) AS tickets_found,
       if(searched OR decision = 'close' OR refresh = 'updated', TIMESTAMPTZ '2026-11-01 00:00:00+00', c.updated_at)
           AS updated_at,
       CASE WHEN searched THEN 'tickets' WHEN decision = 'close' THEN 'auto_ticket_geschlossen'
            WHEN refresh = 'updated' THEN 'tickets' ELSE updated_by END AS updated_by
FROM return_cases c LEFT JOIN ticket_status_refresh r USING (receipt_id)
LEFT JOIN (SELECT *, true AS searched FROM ticket_choices WHERE NOT searched_before) s USING (receipt_id)
