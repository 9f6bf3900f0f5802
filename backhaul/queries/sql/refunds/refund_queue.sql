-- uses: refundable_lines
SELECT receipt_id, item_index, order_gid, line_gid, units, units_per_pack, kind, units / units_per_pack AS packs,
       ordered_quantity, refundable_quantity, line_value
FROM refundable_lines WHERE previous_refund IS NULL QUALIFY dense_rank() OVER (ORDER BY receipt_id) <= 300
