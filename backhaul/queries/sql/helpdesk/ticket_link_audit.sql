-- uses: current_tickets
WITH numbered AS (
    SELECT *, if(channel IN ('shop_a', 'shop_b'),
                 lower(regexp_extract_all(order_reference, '[A-Za-z0-9]+')[1]), NULL) AS own
    FROM return_cases
), texts AS (
    SELECT ticket_id, subject AS text, true AS is_subject FROM current_tickets
    UNION ALL
    SELECT ticket_id, text, false FROM helpdesk_messages
), named AS (
    SELECT DISTINCT ticket_id, is_subject, lower(word) AS number
    FROM texts, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) words(word)
    WHERE lower(word) IN (SELECT own FROM numbered)
)
SELECT receipt_id, ticket_id, any_value(ticket_snapshot.selection_reason) AS selection_reason,
       count(*) FILTER (number = own AND is_subject) > 0 AS in_subject,
       count(*) FILTER (number = own AND NOT is_subject) > 0 AS in_messages,
       count(DISTINCT number) FILTER (number IS DISTINCT FROM own) AS other_orders,
       CASE WHEN in_subject OR in_messages THEN 'confirmed' WHEN other_orders > 0 THEN 'other_order' ELSE 'unproven'
           END AS verdict
FROM numbered LEFT JOIN named USING (ticket_id) WHERE ticket_id IS NOT NULL GROUP BY receipt_id, ticket_id
