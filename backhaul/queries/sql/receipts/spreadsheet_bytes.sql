-- Each message's first spreadsheet, decoded.
-- uses: mime_nodes
WITH chosen AS (
    SELECT * FROM mime_nodes
    WHERE regexp_matches(file_name, '(?i)\.xlsx?$') AND NOT below_spreadsheet
      AND coalesce(attachment_id, inline_data) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY path) = 1
), encoded AS (
    SELECT message_id, file_name,
           CASE WHEN chosen.attachment_id IS NULL THEN inline_data
                ELSE list_filter(attachments, lambda a: a.attachment_id = chosen.attachment_id)[1].data END AS data
    FROM (SELECT DISTINCT message_id, attachments FROM mail_messages) LEFT JOIN chosen USING (message_id)
)
SELECT message_id, file_name,
       CASE WHEN file_name IS NULL THEN 'no_spreadsheet'
            WHEN data IS NULL THEN 'body_missing'
            WHEN regexp_full_match(data, '([\w-]{4})*([\w-]{2}==|[\w-]{3}=)?') THEN 'ok'
            ELSE 'bad_base64' END AS outcome,
       from_base64(CASE WHEN outcome = 'ok' THEN translate(data, '-_', '+/') END) AS content
FROM encoded
