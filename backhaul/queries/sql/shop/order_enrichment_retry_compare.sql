-- uses: shop_cases, order_lookup, order_shipments, buyer_mismatch, refund_reconciliation
SELECT receipt_id, c.enrichment_status AS previous_status, o.outcome AS enrichment_status, o.order_gid, buyer_differs,
       if(o.outcome = 'ok', coalesce(parcels, 0), NULL) AS shipment_count, r.outcome AS comparison, own_sum, difference
FROM shop_cases c JOIN order_lookup o USING (channel, requested_name)
LEFT JOIN buyer_mismatch USING (channel, requested_name)
LEFT JOIN refund_reconciliation r USING (channel, requested_name)
LEFT JOIN (SELECT channel, requested_name, count(*) AS parcels FROM order_shipments GROUP BY ALL)
    USING (channel, requested_name)
WHERE coalesce(c.enrichment_status, 'error') = 'error'
