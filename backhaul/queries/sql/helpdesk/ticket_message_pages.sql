SELECT conv_id AS ticket_id, place // 50 + 1 AS page_no, count(*) AS message_count,
       first(role ORDER BY place) AS first_role, last(role ORDER BY place) AS last_role,
       string_agg(concat(role, ': ', text), chr(10) ORDER BY place) AS transcript
FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) - 1 AS place FROM conversations)
GROUP BY ALL
