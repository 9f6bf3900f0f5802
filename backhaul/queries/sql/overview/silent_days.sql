WITH active AS (
    SELECT DISTINCT timezone('Europe/Berlin', source_received_at)::DATE AS day FROM return_receipts
), calendar AS (
    SELECT unnest(generate_series(min(day), DATE '2026-10-31', INTERVAL 1 DAY))::DATE AS day FROM active
), silent AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS run FROM calendar ANTI JOIN active USING (day)
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       count(*) FILTER (isodow(day) <= 5) AS weekday_count
FROM silent GROUP BY run
