-- uses: priced_cases, priced_packs, needed_quotes, quote_outcomes
WITH whole AS (
    SELECT receipt_id, line_count AS whole_lines, coalesce(amount, 0) AS whole_amount
    FROM needed_quotes JOIN quote_outcomes USING (channel, order_gid, request_key)
    WHERE request_kind = 'whole' AND outcome = 'quoted'
)
SELECT c.receipt_id, pro_rata AS proposed_refund, whole_lines, whole_amount,
       line_sku AS opened_sku, pack_share AS opened_share, amount AS opened_amount
FROM priced_cases c
LEFT JOIN whole w ON w.receipt_id = c.receipt_id AND forced IS NULL
LEFT JOIN priced_packs p ON p.receipt_id = c.receipt_id AND forced IS NULL
WHERE c.previous_refund IS NULL AND status NOT IN ('manual_review', 'pending', 'error')
