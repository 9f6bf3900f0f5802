SELECT conv_id AS ticket_id, count(*) AS message_count,
       first(role ORDER BY turn, role, text) AS first_role, last(role ORDER BY turn, role, text) AS last_role,
       string_agg(concat(role, ': ', text), chr(10) ORDER BY turn, role, text) AS transcript
FROM conversations GROUP BY ALL
