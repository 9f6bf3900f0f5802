-- uses: latest_lookups
WITH fulfillments AS (
    SELECT channel, requested_name, generate_subscripts(hit.fulfillments, 1)::INT AS fulfillment_no,
           unnest(hit.fulfillments) AS f
    FROM latest_lookups
)
SELECT channel, requested_name, fulfillment_no, tracking_no, t.company AS carrier, t.number AS tracking_number,
       t.url AS tracking_url, f.displayStatus AS shipment_status, f.createdAt AS shipped_at
FROM (SELECT *, generate_subscripts(f.trackingInfo, 1)::INT AS tracking_no, unnest(f.trackingInfo) AS t
      FROM fulfillments)
