-- uses: receipt_triage, assignee_load
WITH turns AS (
    SELECT receipt_id, row_number() OVER (ORDER BY received_at DESC, message_id) - 1 AS turn,
           ['agent_a', 'agent_b', 'agent_c'] AS roster, (SELECT assignee FROM assignee_load WHERE is_next) AS starter
    FROM receipt_triage WHERE outcome = 'new'
)
SELECT receipt_id, turn, roster[(list_position(roster, starter) - 1 + turn) % 3 + 1] AS assignee FROM turns
