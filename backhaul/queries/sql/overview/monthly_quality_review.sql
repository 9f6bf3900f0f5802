-- uses: summed_receipts
SELECT date_trunc('month', goods_received_date)::DATE AS goods_month, channel, count(*) AS case_count,
       sum(units)::BIGINT AS received_units, count(*) FILTER (summary_qty IS DISTINCT FROM units) AS mismatched,
       count(*) FILTER (enrichment_status IN ('not_found', 'order_unresolved')) AS order_missing,
       count(*) FILTER (enrichment_status = 'error') AS order_errors,
       count(*) FILTER (ticket_snapshot IS NOT NULL AND ticket_id IS NULL) AS without_ticket,
       count(*) FILTER (status <> 'abgeschlossen') AS still_open, coalesce(sum(proposed_refund), 0) AS proposed_total
FROM return_cases JOIN summed_receipts USING (receipt_id) GROUP BY ALL
