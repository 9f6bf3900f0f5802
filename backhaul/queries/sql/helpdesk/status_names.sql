WITH page AS (
    SELECT try_cast(body AS JSON) AS fields FROM feed_pages
    WHERE feed = 'ticket_fields' ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
), choices AS (
    SELECT field -> 'choices' AS choices, unnest(json_keys(field, 'choices')) AS code
    FROM (SELECT unnest(json_extract(fields, '$[*]')) AS field FROM page) WHERE (field ->> 'name') = 'status'
)
SELECT try_cast(code AS INT) AS status_code,
       if(json_array_length(choices -> code) > 0, choices -> code ->> 0, choices ->> code) AS status_name
FROM choices WHERE regexp_full_match(code, '\d+')
