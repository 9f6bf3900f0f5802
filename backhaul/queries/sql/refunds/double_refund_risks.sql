-- uses: allocated_items
SELECT order_gid, line_gid, shop_sku, count(DISTINCT receipt_id) AS receipt_count, sum(units)::BIGINT AS claimed_units,
       max(capacity) AS capacity, (sum(units) - max(capacity))::BIGINT AS excess_units
FROM allocated_items JOIN return_cases USING (receipt_id)
WHERE units > 0 AND order_gid IS NOT NULL GROUP BY ALL HAVING excess_units > 0
