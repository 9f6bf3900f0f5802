-- uses: refundable_lines
WITH entries AS (
    SELECT receipt_id, channel, order_gid, previous_refund, 'whole' AS request_kind, line_gid,
           least(sum(units // units_per_pack), first(refundable_quantity ORDER BY item_index)) AS quantity
    FROM refundable_lines WHERE opened_packs <= 1 AND kind = 'position' GROUP BY ALL
    UNION ALL
    SELECT receipt_id, channel, order_gid, previous_refund, 'pack', line_gid, 1
    FROM refundable_lines WHERE opened_packs = 1 AND kind = 'betrag'
)
SELECT receipt_id, request_kind, channel, order_gid, previous_refund,
       array_to_string(list_sort(list(line_gid || ':' || quantity)), ',') AS request_key, count(*) AS line_count
FROM entries WHERE quantity >= 1 GROUP BY receipt_id, request_kind, channel, order_gid, previous_refund
