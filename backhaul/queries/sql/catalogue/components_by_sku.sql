-- uses: bom_edges, product_snapshot
WITH usable AS (
    SELECT *, EXISTS (SELECT 1 FROM product_snapshot
                      WHERE is_current AND NOT is_deactivated AND article_id = parent_article_id) AS active
    FROM bom_edges WHERE amount > 0 AND parent_sku IS NOT NULL AND child_sku IS NOT NULL
), kept AS (
    SELECT * FROM usable QUALIFY rank() OVER (PARTITION BY parent_sku ORDER BY active DESC, parent_article_id) = 1
), summed AS (
    SELECT parent_sku, child_sku, parent_article_id, sum(amount)::BIGINT AS amount FROM kept GROUP BY ALL
)
SELECT *, (sum(amount) OVER (PARTITION BY parent_sku))::BIGINT AS units_per_pack FROM summed
