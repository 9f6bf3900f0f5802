-- uses: latest_lookups
SELECT channel, requested_name, outcome, hit.id AS order_gid, hit.createdAt AS order_created_at,
       coalesce(nullif(hit.email, ''), hit.customer.defaultEmailAddress.emailAddress) AS customer_email,
       hit.displayFinancialStatus AS financial_status, hit.displayFulfillmentStatus AS fulfillment_status,
       try_cast(hit.currentTotalPriceSet.shopMoney.amount AS DECIMAL(18, 2)) AS current_total,
       try_cast(hit.totalPriceSet.shopMoney.amount AS DECIMAL(18, 2)) AS original_total,
       try_cast(hit.currentSubtotalPriceSet.shopMoney.amount AS DECIMAL(18, 2)) AS current_subtotal,
       try_cast(hit.totalShippingPriceSet.shopMoney.amount AS DECIMAL(18, 2)) AS shipping,
       try_cast(hit.totalDiscountsSet.shopMoney.amount AS DECIMAL(18, 2)) AS discounts,
       try_cast(hit.totalRefundedSet.shopMoney.amount AS DECIMAL(18, 2)) AS refunded
FROM latest_lookups
