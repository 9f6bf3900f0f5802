-- uses: latest_receipts
WITH names AS (
    SELECT receipt_id, order_name, sender_name,
           concat_ws(' ', nullif(order_snapshot.first_name, ''), nullif(order_snapshot.last_name, '')) AS buyer
    FROM return_cases JOIN latest_receipts USING (receipt_id) WHERE order_snapshot IS NOT NULL
), word_sets AS (
    SELECT *, [list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\pL\pN_]'),
               lambda word: length(word) > 1)
               FOR text IN [sender_name, buyer]] AS w
    FROM names
)
SELECT * EXCLUDE (w), len(list_intersect(w[1], w[2]))::INT AS shared_words FROM word_sets
WHERE len(w[1]) > 0 AND len(w[2]) > 0 AND NOT list_has_all(w[1], w[2]) AND NOT list_has_all(w[2], w[1])
