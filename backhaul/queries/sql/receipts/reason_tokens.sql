-- uses: latest_receipts, reason_lines
SELECT receipt_id, coalesce(string_agg(token, ';' ORDER BY line_no), '') AS tokens, count(token)::INT AS token_count,
       string_agg(note, ' | ' ORDER BY line_no) AS note
FROM latest_receipts LEFT JOIN reason_lines USING (receipt_id, ingested_at) GROUP BY ALL
