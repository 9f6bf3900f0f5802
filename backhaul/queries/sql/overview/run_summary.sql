-- uses: receipt_triage, shop_cases, order_lookup, ticket_status_refresh, ticket_selection, refund_proposals
SELECT job, outcome, count(*) AS row_count FROM (
    SELECT 'ingest' AS job, outcome FROM receipt_triage
    UNION ALL SELECT 'enrichment', coalesce(outcome, 'pending')
              FROM shop_cases LEFT JOIN order_lookup USING (channel, requested_name) WHERE enrichment_status IS NULL
    UNION ALL SELECT 'ticket_refresh', refresh FROM ticket_status_refresh
    UNION ALL SELECT 'ticket_close', decision FROM ticket_status_refresh
    UNION ALL SELECT 'ticket_link', selection_reason FROM ticket_selection
    UNION ALL SELECT 'refund', status FROM refund_proposals
) GROUP BY ALL
