-- uses: allocated_items
SELECT receipt_id, item_index, shop_sku, line_gid, line_sku, units_per_pack, units, kind FROM allocated_items
