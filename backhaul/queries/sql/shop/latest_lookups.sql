-- The response that counts for each requested name, with the order if it found exactly one.
WITH latest AS (
    SELECT *, list_filter(body.orders.edges, lambda edge: edge.node.name = requested_name) AS hits FROM order_responses
    QUALIFY row_number() OVER (PARTITION BY channel, requested_name ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT channel, requested_name, response_id,
       CASE WHEN fetch_error IS NOT NULL THEN 'error' WHEN len(hits) = 1 THEN 'ok' ELSE 'not_found' END AS outcome,
       CASE WHEN outcome = 'ok' THEN hits[1].node END AS hit
FROM latest
