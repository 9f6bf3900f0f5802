-- uses: stock_snapshot, product_snapshot, bom_edges, sku_mapping_upsert
SELECT (SELECT max(snapshot_date) FROM stock_snapshot) AS stock_day,
       (SELECT max(snapshot_date) FROM product_snapshot) AS product_day,
       (SELECT count(*) FROM stock_snapshot) AS stock_rows,
       (SELECT count(*) FROM product_snapshot) AS product_rows,
       (SELECT count(*) FROM stock_snapshot WHERE is_current) AS articles,
       (SELECT count(*) FROM stock_snapshot WHERE is_current AND shop_sku <> '') AS articles_with_shop_sku,
       (SELECT count(*) FROM product_snapshot WHERE is_current) AS products,
       (SELECT count(*) FROM bom_edges) AS edge_rows,
       (SELECT count(DISTINCT parent_article_id) FROM bom_edges) AS set_count,
       (SELECT count(*) FROM sku_mapping_upsert) AS mapping_rows,
       (SELECT count(*) FROM sku_mapping_upsert WHERE article_no IS NULL OR is_ambiguous) AS unresolved_rows
