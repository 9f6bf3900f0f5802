-- uses: refund_requests, quote_outcomes
SELECT r.* FROM refund_requests r LEFT JOIN quote_outcomes USING (channel, order_gid, request_key)
WHERE coalesce(outcome, 'failed') = 'failed'
