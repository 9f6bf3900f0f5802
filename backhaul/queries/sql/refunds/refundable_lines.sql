-- The allocated units of shop cases with an order, whether or not the case has a proposal.
-- uses: allocated_items
SELECT a.*, channel, order_gid, proposed_refund AS previous_refund,
       count(*) FILTER (kind = 'betrag') OVER (PARTITION BY receipt_id) AS opened_packs
FROM allocated_items a JOIN return_cases USING (receipt_id)
WHERE units > 0 AND channel IN ('shop_a', 'shop_b') AND order_gid IS NOT NULL
