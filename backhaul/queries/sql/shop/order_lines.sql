-- uses: line_nodes
WITH summed AS (
    SELECT *, try_cast(line.discountedTotalSet.shopMoney.amount AS DECIMAL(18, 2)) AS line_total,
           coalesce(list_sum([try_cast(d.allocatedAmountSet.shopMoney.amount AS DECIMAL(18, 2))
                              FOR d IN line.discountAllocations]), 0)::DECIMAL(18, 2) AS discount,
           coalesce(list_sum([try_cast(t.priceSet.shopMoney.amount AS DECIMAL(18, 2))
                              FOR t IN line.taxLines]), 0)::DECIMAL(18, 2) AS tax_amount
    FROM line_nodes
)
SELECT channel, requested_name, line_no, line.id AS line_gid, line.sku, line.title, line.quantity,
       line.currentQuantity AS current_quantity, line.refundableQuantity AS refundable_quantity,
       try_cast(line.originalUnitPriceSet.shopMoney.amount AS DECIMAL(18, 2)) AS unit_price, line_total, discount,
       if(line_total - discount < 0, line_total, line_total - discount)::DECIMAL(18, 2) AS estimated_value,
       coalesce(line_total - discount < 0, false) AS discount_counted_twice,
       coalesce(len(line.taxLines), 0)::INT AS tax_count, tax_amount
FROM summed
