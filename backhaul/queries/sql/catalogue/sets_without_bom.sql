-- uses: bom_edges, product_snapshot
SELECT article_id, sku, title_de FROM product_snapshot
WHERE is_current AND product_type = 2 AND NOT is_deactivated AND article_id IS NOT NULL
  AND article_id NOT IN (SELECT parent_article_id FROM bom_edges)
