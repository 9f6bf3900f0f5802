-- uses: refundable_lines, needed_quotes, quote_outcomes, priced_packs
WITH answers AS (
    SELECT receipt_id,
           any_value(CASE WHEN outcome IS NULL THEN 'pending' WHEN outcome = 'failed' THEN 'error'
                          WHEN outcome = 'already_refunded' THEN 'bereits_erstattet' END ORDER BY request_kind DESC)
                              AS stopped,
           coalesce(max(amount) FILTER (request_kind = 'whole'), 0) AS whole,
               coalesce(sum(amount), 0) AS whole_and_pack,
           any_value(maximum ORDER BY request_kind DESC) AS shop_maximum
    FROM needed_quotes LEFT JOIN quote_outcomes USING (channel, order_gid, request_key) GROUP BY ALL
), sums AS (
    SELECT c.*, answers.* EXCLUDE (receipt_id), refunded_before,
           if(opened_packs > 1, 'manual_review', stopped) AS forced,
           if(refunded_before, NULL, coalesce(whole, 0) + coalesce(amount, 0)) AS proposal,
           if(forced = 'bereits_erstattet', 0, NULL) AS forced_amount
    FROM (SELECT DISTINCT receipt_id, previous_refund, opened_packs FROM refundable_lines) c
    LEFT JOIN answers USING (receipt_id) LEFT JOIN priced_packs USING (receipt_id)
)
SELECT receipt_id, previous_refund, forced,
       CASE WHEN forced IS NOT NULL THEN forced WHEN shop_maximum <= 0 THEN 'bereits_erstattet'
            WHEN refunded_before THEN 'teilweise_erstattet'
            WHEN proposal <= 0 THEN 'kein_betrag' ELSE 'offen' END AS status,
       if(forced IS NULL, proposal, forced_amount)::DECIMAL(18, 2) AS pro_rata,
       if(forced IS NULL, coalesce(whole_and_pack, 0), forced_amount)::DECIMAL(18, 2) AS full_amount,
       if(forced IS NULL, shop_maximum, forced_amount)::DECIMAL(18, 2) AS maximum
FROM sums
