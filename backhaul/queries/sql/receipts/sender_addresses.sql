-- uses: latest_receipts
WITH addresses AS (
    SELECT receipt_id,
           list_filter([regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR line IN sender_lines],
                       lambda line: line <> '') AS lines
    FROM latest_receipts
), places AS (
    SELECT *, list_filter(
        [regexp_extract(line, '^([A-Z]{2})-(\d{4,6})[\s\v\x85\pZ]+(.+)$', ['country', 'code', 'city'])
            FOR line IN lines],
        lambda p: p.country <> '')[-1] AS place
    FROM addresses
)
SELECT receipt_id, len(lines)::INT AS line_count, place.country AS country_code, place.code AS postal_code, place.city
FROM places
