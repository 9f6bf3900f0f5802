-- uses: refund_proposals
WITH patched AS (
    SELECT receipt_id, pro_rata AS proposed_refund, full_amount, maximum, status AS refund_status,
           TIMESTAMPTZ '2026-11-01 00:00:00+00' AS updated_at, 'erstattung' AS updated_by
    FROM refund_proposals WHERE status NOT IN ('manual_review', 'pending', 'error')
)
FROM patched
UNION ALL
SELECT receipt_id, proposed_refund, refund_options.full_amount, refund_options.maximum, refund_options.status,
       updated_at, updated_by
FROM return_cases ANTI JOIN patched USING (receipt_id)
