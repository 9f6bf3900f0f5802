-- Spreads the least id along shared identifiers until nothing changes.
WITH RECURSIVE identifiers AS (
    SELECT receipt_id, unnest([
        'e' || nullif(lower(regexp_replace(customer_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''),
        'c' || nullif(order_snapshot.customer_gid, ''), 't' || ticket_id]) AS identifier
    FROM return_cases
), labels(receipt_id, group_id) USING KEY (receipt_id) AS (
    SELECT receipt_id, receipt_id FROM return_cases
    UNION ALL
    SELECT i.receipt_id, min(offers.group_id)
    FROM (SELECT identifier, min(group_id) AS group_id
          FROM labels JOIN identifiers USING (receipt_id) GROUP BY ALL) offers
    JOIN identifiers i USING (identifier) JOIN recurring.labels held ON held.receipt_id = i.receipt_id
    WHERE offers.group_id < held.group_id GROUP BY ALL
)
SELECT receipt_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_cases,
       coalesce(sum(proposed_refund) OVER (PARTITION BY group_id), 0) AS group_proposed
FROM labels JOIN return_cases USING (receipt_id)
