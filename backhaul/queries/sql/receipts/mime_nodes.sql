-- Every node of every readable MIME tree. Sorting by path gives depth-first order.
WITH RECURSIVE walk(message_id, path, node, below_spreadsheet) AS (
    SELECT DISTINCT message_id, []::BIGINT[], payload::JSON, false FROM mail_messages WHERE json_valid(payload)
    UNION ALL
    SELECT message_id,
           list_append(path, generate_subscripts(json_extract(node, '$.parts[*]'), 1)),
           unnest(json_extract(node, '$.parts[*]')),
           below_spreadsheet OR coalesce(regexp_matches(node ->> 'filename', '(?i)\.xlsx?$'), false)
    FROM walk
)
SELECT *, node ->> 'filename' AS file_name,
       nullif(node ->> '$.body.attachmentId', '') AS attachment_id, nullif(node ->> '$.body.data', '') AS inline_data
FROM walk
