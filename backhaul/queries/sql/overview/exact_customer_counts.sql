-- The exact numbers that distinct_returning_customers estimates.
SELECT channel, created_month, count(*) AS case_count, count(DISTINCT email) AS customers
FROM (SELECT channel, strftime(timezone('UTC', created_at), '%Y-%m') AS created_month,
             lower(regexp_replace(customer_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS email
      FROM return_cases)
WHERE email <> '' GROUP BY CUBE (channel, created_month)
