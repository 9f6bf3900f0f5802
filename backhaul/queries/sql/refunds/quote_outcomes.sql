WITH answers AS (
    SELECT *, body."order".suggestedRefund AS suggested,
           coalesce(array_to_string(list_sort([e.lineItemId || ':' || e.quantity FOR e IN request]), ','), '')
               AS request_key,
           CASE WHEN list_bool_or([e.message ILIKE '%cannot refund more items than were purchased%' FOR e IN errors])
                THEN 'already_refunded'
                WHEN len(errors) > 0 THEN 'failed' WHEN suggested IS NULL THEN 'empty' ELSE 'quoted' END AS outcome
    FROM refund_quotes
)
SELECT channel, order_gid, request_key, outcome,
       try_cast(quote.amountSet.shopMoney.amount AS DECIMAL(18, 2)) AS amount,
       try_cast(quote.subtotalSet.shopMoney.amount AS DECIMAL(18, 2)) AS subtotal,
       try_cast(quote.totalTaxSet.shopMoney.amount AS DECIMAL(18, 2)) AS tax,
       try_cast(quote.maximumRefundableSet.shopMoney.amount AS DECIMAL(18, 2)) AS maximum
FROM (SELECT *, CASE WHEN outcome = 'quoted' THEN suggested END AS quote FROM answers)
QUALIFY row_number() OVER (PARTITION BY channel, order_gid, request_key ORDER BY fetched_at DESC, quote_id DESC) = 1
