-- uses: current_tickets, status_names
SELECT ticket_id, status_code, coalesce(status_name, status_code::VARCHAR) AS label,
       coalesce(label IN ('Resolved', 'Closed', 'Gelöst & Happy'), false) AS is_done
FROM current_tickets LEFT JOIN status_names USING (status_code)
