-- Each item tried against every line of its order. What earlier items took is capped by the capacity.
-- uses: mapped_items, components_by_sku
WITH lines AS (
    SELECT receipt_id, generate_subscripts(order_snapshot.lines, 1) AS position, unnest(order_snapshot.lines) AS line
    FROM return_cases
), chosen AS (
    SELECT receipt_id, item_index, line, line.sku = shop_sku AS direct,
           coalesce(line.refundable_quantity, line.current_quantity, 0) AS open,
           open * if(direct, 1, amount) AS capacity, if(direct, 1, units_per_pack) AS units_per_pack
    FROM mapped_items JOIN lines USING (receipt_id)
    LEFT JOIN components_by_sku ON parent_sku = line.sku AND child_sku = shop_sku
    WHERE line.line_gid IS NOT NULL AND (direct OR amount IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY receipt_id, item_index ORDER BY open > 0 DESC, direct DESC, position) = 1
), running AS (
    SELECT *, greatest(capacity, 0) AS room,
           sum(received) OVER (PARTITION BY receipt_id, line.line_gid, shop_sku ORDER BY item_index) AS so_far
    FROM mapped_items LEFT JOIN chosen USING (receipt_id, item_index)
)
SELECT receipt_id, item_index, received, shop_sku, line.line_gid, line.sku AS line_sku, capacity, units_per_pack,
       line.quantity AS ordered_quantity, line.refundable_quantity, line.estimated_value AS line_value,
       (least(so_far, room) - least(so_far - received, room))::BIGINT AS units,
       CASE WHEN units % units_per_pack = 0 THEN 'position' WHEN units_per_pack IS NOT NULL THEN 'betrag' END AS kind
FROM running
