-- The own sum is a fraction of whole cents over a common denominator, rounded half to even.
-- uses: order_lookup, order_lines, quote_outcomes
WITH kept AS (
    SELECT *, coalesce(refundable_quantity, current_quantity) AS open,
           (coalesce(estimated_value, 0) * 100)::HUGEINT AS cents,
           if(quantity <> 0, quantity, open)::HUGEINT AS ordered
    FROM order_lines WHERE line_gid <> '' AND open > 0
), requests AS (
    SELECT channel, requested_name, array_to_string(list_sort(list(line_gid || ':' || open)), ',') AS request_key,
           abs(list_reduce(list(ordered), lambda a, b: lcm(a, b))) AS d
    FROM kept GROUP BY channel, requested_name
), sums AS (
    SELECT channel, requested_name, request_key, sum(cents * open * (d // ordered)) AS n,
           sign(n) * (abs(n) // d + (2 * (abs(n) % d) + (abs(n) // d) % 2 > d)::INT) * 0.01 AS own
    FROM kept JOIN requests USING (channel, requested_name) GROUP BY channel, requested_name, request_key, d
)
SELECT channel, requested_name,
       CASE WHEN own IS NULL THEN 'nothing_refundable' WHEN q.outcome IS NULL THEN 'pending'
            WHEN q.outcome IN ('failed', 'already_refunded') THEN 'error'
            WHEN q.outcome = 'empty' THEN 'no_quote' ELSE 'compared' END AS outcome,
       CASE WHEN q.outcome = 'quoted' THEN own::DECIMAL(18, 2) END AS own_sum,
       amount AS quoted_amount, subtotal AS quoted_subtotal, tax AS quoted_tax, maximum,
       (own_sum - amount)::DECIMAL(18, 2) AS difference
FROM order_lookup o LEFT JOIN sums USING (channel, requested_name)
LEFT JOIN quote_outcomes q USING (channel, order_gid, request_key)
WHERE o.outcome = 'ok'
