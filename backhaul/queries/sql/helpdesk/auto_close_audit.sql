-- uses: ticket_status_refresh
SELECT receipt_id, sha256(concat_ws('|', 'fall_auto_geschlossen', receipt_id, ticket_id, epoch_us(updated_at)))
           AS action_id,
       'fall_auto_geschlossen' AS action_type, ticket_id::VARCHAR AS external_id, true AS success,
       'system (ticket sync)' AS executed_by, TIMESTAMPTZ '2026-11-01 00:00:00+00' AS executed_at,
       ticket_id AS payload_ticket_id, label AS payload_ticket_status
FROM ticket_status_refresh JOIN return_cases USING (receipt_id, ticket_id) WHERE decision = 'close'
