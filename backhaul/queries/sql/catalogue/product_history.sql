-- uses: product_snapshot
WITH daily AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no, (sku, price, cost_price, is_deactivated) AS tracked
    FROM product_snapshot
    QUALIFY article_id IS NOT NULL
        AND row_number() OVER (PARTITION BY article_id, snapshot_date ORDER BY page_no, entry_no) = 1
), marked AS (
    SELECT *, lag(day_no) OVER days IS DISTINCT FROM day_no - 1 OR lag(tracked) OVER days IS DISTINCT FROM tracked
               AS starts
    FROM daily WINDOW days AS (PARTITION BY article_id ORDER BY day_no)
)
SELECT article_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       sku, price, cost_price, is_deactivated, bool_or(is_current) AS is_current
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY article_id ORDER BY day_no) AS run FROM marked)
GROUP BY article_id, run, sku, price, cost_price, is_deactivated
