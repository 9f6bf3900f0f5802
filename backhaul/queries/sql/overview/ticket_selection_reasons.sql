SELECT ticket_snapshot.selection_reason, count(*) AS case_count
FROM return_cases WHERE ticket_snapshot IS NOT NULL GROUP BY ALL
