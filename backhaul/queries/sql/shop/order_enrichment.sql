-- uses: shop_cases, order_lookup, order_lines
WITH patched AS (
    SELECT receipt_id, outcome AS enrichment_status, o.order_gid,
           if(outcome = 'ok', requested_name, NULL) AS order_name,
           o.order_created_at, o.customer_email, current_subtotal AS order_total_net,
           if(outcome = 'ok', coalesce(lines, 0), NULL) AS line_count,
           TIMESTAMPTZ '2026-11-01 00:00:00+00' AS enriched_at, TIMESTAMPTZ '2026-11-01 00:00:00+00' AS updated_at,
           'anreicherung' AS updated_by
    FROM shop_cases c JOIN order_lookup o USING (channel, requested_name)
    LEFT JOIN (SELECT channel, requested_name, count(*) AS lines FROM order_lines GROUP BY ALL)
        USING (channel, requested_name)
    WHERE c.enrichment_status IS NULL
)
FROM patched
UNION ALL
SELECT receipt_id, enrichment_status, order_gid, order_name, order_created_at, customer_email, order_total_net,
       if(order_snapshot IS NULL, NULL, coalesce(len(order_snapshot.lines), 0)), enriched_at, updated_at, updated_by
FROM return_cases ANTI JOIN patched USING (receipt_id)
