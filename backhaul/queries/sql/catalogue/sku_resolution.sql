-- uses: stock_snapshot
WITH stock AS (
    SELECT article_no, shop_sku, ean, description AS product_name FROM stock_snapshot WHERE is_current
), skus AS (
    SELECT DISTINCT sku_reported FROM return_receipt_items WHERE sku_reported <> ''
), numbers AS (
    SELECT text, try_cast(regexp_extract(text, '^[\s\v\x85\pZ]*([+-]?\d+)[\s\v\x85\pZ]*$', 1) AS BIGINT) AS value
    FROM (SELECT article_no AS text FROM stock UNION SELECT sku_reported FROM skus)
), by_value AS (
    SELECT sku_reported, articles.* EXCLUDE (value), count(article_no) OVER (PARTITION BY sku_reported) AS hits
    FROM skus JOIN numbers ON text = sku_reported
    LEFT JOIN (SELECT stock.*, value FROM stock JOIN numbers ON text = article_no) articles USING (value)
    WHERE NOT EXISTS (SELECT 1 FROM stock WHERE stock.article_no = sku_reported)
), matched AS (
    SELECT *, 'exact' AS match_method FROM skus JOIN stock ON article_no = sku_reported
    UNION ALL BY NAME
    SELECT * EXCLUDE (hits), 'zero_padded' AS match_method FROM by_value WHERE hits = 1
    UNION ALL BY NAME
    SELECT DISTINCT sku_reported, if(hits = 0, 'kein_treffer', 'mehrdeutig') AS match_method FROM by_value
    WHERE hits <> 1
)
SELECT *, if((SELECT count(*) FROM stock WHERE stock.ean = matched.ean) = 1, 'high', 'medium') AS match_confidence,
       match_method = 'mehrdeutig' AS is_ambiguous
FROM matched
