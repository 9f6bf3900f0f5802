-- uses: receipt_triage
SELECT message_id, received_at, if(outcome = 'unreadable', 'workbook', 'attachment') AS stage,
       if(outcome = 'unreadable', 'not a workbook with at least one sheet', outcome) AS error,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' AS rejected_at
FROM receipt_triage WHERE receipt_id IS NULL
