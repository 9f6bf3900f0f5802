-- uses: line_nodes
SELECT channel, requested_name, line_no, tax_no, tax.ratePercentage AS "percent",
       try_cast(tax.priceSet.shopMoney.amount AS DECIMAL(18, 2)) AS amount
FROM (SELECT *, generate_subscripts(line.taxLines, 1)::INT AS tax_no, unnest(line.taxLines) AS tax FROM line_nodes)
