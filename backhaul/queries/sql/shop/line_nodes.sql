-- uses: latest_lookups
SELECT channel, requested_name, generate_subscripts(hit.lineItems.edges, 1)::INT AS line_no,
       unnest(hit.lineItems.edges).node AS line
FROM latest_lookups
