-- uses: spreadsheet_bytes
SELECT message_id, outcome, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM spreadsheet_bytes
