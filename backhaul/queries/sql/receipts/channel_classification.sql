-- uses: receipt_headers
SELECT message_id,
       CASE WHEN raw IS NULL THEN 'lager'
            WHEN regexp_full_match(raw, '#\d{6,}(_\d\d)?') THEN 'shop_a'
            WHEN regexp_full_match(raw, '#?[Gg]\d{3,}(_\d\d)?') THEN 'shop_b'
            WHEN regexp_matches(raw, '^[Cc][Oo][Mm]-') THEN 'market_a'
            WHEN regexp_full_match(raw, '[Bb][Gg]-\d+') THEN 'b2b'
            WHEN regexp_full_match(raw, '\d{6}(_\d\d)?') THEN 'provider_internal'
            WHEN regexp_full_match(raw, '[A-Za-z0-9]{6}') THEN 'market_b'
            ELSE 'unbekannt' END AS channel,
       nullif(ltrim(raw, '#'), '') AS order_reference,
       CASE WHEN regexp_matches(raw, '_\d\d$') THEN try_cast(right(raw, 2) AS INT) ELSE 1 END AS shipment_no,
       CASE WHEN channel IN ('shop_a', 'shop_b') THEN '#' || split_part(order_reference, '_', 1) END AS order_name
FROM (SELECT message_id, order_reference_raw AS raw FROM receipt_headers)
