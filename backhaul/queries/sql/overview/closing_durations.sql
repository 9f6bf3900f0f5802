-- The exact durations from which case_turnaround_quantiles estimates.
SELECT channel, date_trunc('month', timezone('UTC', closed_at))::DATE AS closed_month,
       list_sort(list((epoch_us(closed_at) - epoch_us(created_at)) // 1000000)) AS seconds
FROM return_cases
WHERE status = 'abgeschlossen' AND closed_at >= created_at AND resolution IS DISTINCT FROM 'vor_tool_start'
GROUP BY ALL
