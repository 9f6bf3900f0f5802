SELECT member AS assignee, count(receipt_id) AS case_count,
       count(receipt_id) FILTER (status <> 'abgeschlossen') AS open_count,
       row_number() OVER (ORDER BY count(receipt_id), member) = 1 AS is_next
FROM (VALUES ('agent_a'), ('agent_b'), ('agent_c')) roster(member) LEFT JOIN return_cases c ON c.assignee = member
GROUP BY member
