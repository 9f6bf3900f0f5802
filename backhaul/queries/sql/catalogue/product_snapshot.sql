-- uses: product_entries
SELECT snapshot_date, page_no, entry_no, (entry ->> 'Id')::BIGINT AS article_id, nullif(entry ->> 'SKU', '') AS sku,
       list_filter(json_extract(entry, '$.Title[*]'),
                   lambda t: (t ->> 'LanguageCode') = 'DE' AND (t ->> 'Text') <> '')[1] ->> 'Text' AS title_de,
       (entry ->> 'Type')::BIGINT AS product_type,
           coalesce((entry ->> 'IsDeactivated')::BOOLEAN, false) AS is_deactivated,
       (entry ->> 'CostPrice')::DECIMAL(18, 2) AS cost_price, (entry ->> 'Price')::DECIMAL(18, 2) AS price,
       coalesce(json_array_length(entry, '$.BillOfMaterial'), 0)::INT AS bom_entries,
       snapshot_date = max(snapshot_date) OVER () AS is_current
FROM product_entries
