-- uses: order_lookup, order_lines
WITH judged AS (
    SELECT channel, original_total - shipping AS goods, abs(goods - sum(estimated_value)) AS gap,
           CASE WHEN goods IS NULL OR bool_or(line_total IS NULL) THEN 'incomplete'
                WHEN bool_and(discount = 0) THEN 'no_discount'
                WHEN sum(line_total) = goods THEN 'included'
                WHEN sum(estimated_value) = goods THEN 'not_included'
                ELSE 'unexplained' END AS pattern
    FROM order_lookup LEFT JOIN order_lines USING (channel, requested_name)
    WHERE outcome = 'ok' GROUP BY channel, requested_name, original_total, shipping
)
SELECT channel, pattern, count(*) AS order_count,
       (sum(gap) FILTER (pattern <> 'incomplete'))::DECIMAL(38, 2) AS estimate_gap
FROM judged GROUP BY ALL
