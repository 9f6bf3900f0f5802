WITH runs AS (
    SELECT job_name, run_id, min(ts) AS first_line_at, max(ts) AS last_line_at,
           list(try_cast(regexp_extract(message, 'Container called exit\((\d+)\)', 1) AS INT)) AS codes
    FROM job_logs WHERE resource_type = 'batch_job' AND starts_with(job_name, 'rma-') GROUP BY ALL
)
SELECT * EXCLUDE (codes), list_max(codes) AS exit_code FROM runs
WHERE NOT list_has_any(codes, [1, 2])
  AND (exit_code > 0 OR exit_code IS NULL AND last_line_at < TIMESTAMPTZ '2026-10-31 23:00:00+00')
