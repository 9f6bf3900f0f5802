-- Every line of every stored reason, as a token and a note.
WITH lines AS (
    SELECT receipt_id, ingested_at, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(reason_raw, '[\r\n]') AS parts FROM return_receipts)
), sides AS (
    SELECT *, regexp_replace(split_part(line, ':', 1), '[\x{2013}\x{2014}\x{2011}]', '-', 'g') AS head,
           regexp_extract(line, ':(.*)', 1) AS tail
    FROM lines
)
SELECT receipt_id, ingested_at, line_no,
       nullif(trim(regexp_replace(lower(head), '[\s\v\x85\pZ]+', ' ', 'g')), '') AS token,
       nullif(regexp_replace(tail, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS note
FROM sides
