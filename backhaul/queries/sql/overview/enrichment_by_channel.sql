SELECT channel, enrichment_status, count(*) AS case_count FROM return_cases GROUP BY ALL
