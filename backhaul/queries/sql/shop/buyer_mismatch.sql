-- uses: latest_lookups
WITH names AS (
    SELECT channel, requested_name, hit.shippingAddress.name AS recipient, hit.shippingAddress.address2 AS care_of,
           concat_ws(' ', nullif(hit.customer.firstName, ''), nullif(hit.customer.lastName, '')) AS buyer
    FROM latest_lookups WHERE outcome = 'ok'
), word_sets AS (
    SELECT *, [list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\pL\pN_]'),
               lambda word: length(word) > 1)
               FOR text IN [buyer, recipient, care_of]] AS w
    FROM names
)
SELECT channel, requested_name, buyer, recipient,
       NOT (len(w[1]) = 0 OR len(w[2]) = 0
            OR list_has_all(w[1], w[2]) OR list_has_all(w[2], w[1]) OR list_has_all(w[3], w[1])) AS buyer_differs
FROM word_sets
