-- uses: allocated_items
SELECT receipt_id, count(item_index) AS item_count, count(line_gid) AS matched_items,
       coalesce(sum(received), 0)::BIGINT AS received_units, coalesce(sum(units), 0)::BIGINT AS refundable_units,
       count(*) FILTER (kind = 'betrag') AS partial_items,
       CASE refundable_units WHEN 0 THEN 'none' WHEN received_units THEN 'full' ELSE 'partial' END AS verdict
FROM (SELECT receipt_id FROM return_cases) LEFT JOIN allocated_items USING (receipt_id) GROUP BY receipt_id
