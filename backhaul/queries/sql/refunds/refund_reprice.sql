-- uses: priced_cases
SELECT receipt_id, previous_refund, p.status AS outcome, if(kept, previous_refund, pro_rata) AS proposed_refund,
       if(kept, refund_options.full_amount, p.full_amount) AS full_amount,
       if(kept, refund_options.status, p.status) AS refund_status,
       if(kept, updated_at, TIMESTAMPTZ '2026-11-01 00:00:00+00') AS updated_at
FROM (SELECT *, status IN ('manual_review', 'pending', 'error') AS kept FROM priced_cases) p
JOIN return_cases USING (receipt_id) WHERE previous_refund IS NOT NULL
