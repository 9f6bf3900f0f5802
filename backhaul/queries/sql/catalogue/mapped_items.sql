-- The stored items with their shop SKU and their quantity as countable units.
-- uses: sku_mapping_upsert
SELECT *, if(quantity > 0, quantity, 0) AS received,
       (SELECT min(shop_sku) FROM sku_mapping_upsert m WHERE m.sku_reported = i.sku_reported AND shop_sku <> '')
           AS shop_sku
FROM return_receipt_items i
