-- Every case with an email paired with each of its candidate tickets, or with none.
-- uses: latest_receipts, current_tickets, status_labels
WITH searches AS (
    SELECT receipt_id, goods_received_date, ticket_snapshot IS NOT NULL AS searched_before, ticket_id AS linked_before,
           lower(regexp_replace(customer_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS address,
           nullif(regexp_replace(order_reference, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS wanted,
           coalesce(goods_received_date, DATE '2026-11-01') - 120 AS searched_from
    FROM return_cases JOIN latest_receipts USING (receipt_id) WHERE customer_email IS NOT NULL
)
SELECT *, coalesce(contains(subject, wanted), false) AS named,
       coalesce(timezone('UTC', created_at)::DATE <= goods_received_date, true) AS early
FROM searches LEFT JOIN (FROM current_tickets JOIN status_labels USING (ticket_id))
    ON email = address AND timezone('UTC', updated_at) >= searched_from
