-- uses: reason_statistics
SELECT m.* REPLACE (coalesce(s.last_seen_at, m.last_seen_at) AS last_seen_at,
                    coalesce(s.occurrence_count, m.occurrence_count) AS occurrence_count)
FROM reason_mapping m LEFT JOIN reason_statistics s ON token = reason_normalized
UNION ALL BY NAME
SELECT * RENAME (token AS reason_normalized), false AS reviewed
FROM reason_statistics WHERE token NOT IN (SELECT reason_normalized FROM reason_mapping)
