-- uses: stock_snapshot, product_snapshot
WITH held AS (
    SELECT snapshot_date, shop_sku, coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS units,
           (SELECT max(p.snapshot_date) FROM product_snapshot p WHERE p.snapshot_date <= s.snapshot_date) AS price_date
    FROM stock_snapshot s WHERE shop_sku <> '' GROUP BY snapshot_date, shop_sku
), costs AS (
    SELECT snapshot_date AS price_date, sku AS shop_sku,
           first(cost_price ORDER BY is_deactivated, article_id NULLS LAST, cost_price) AS cost_price
    FROM product_snapshot WHERE cost_price IS NOT NULL GROUP BY ALL
)
SELECT *, (units::HUGEINT * cost_price)::DECIMAL(38, 2) AS capital
FROM held LEFT JOIN costs USING (price_date, shop_sku)
