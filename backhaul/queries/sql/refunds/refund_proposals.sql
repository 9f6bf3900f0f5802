-- uses: priced_cases
SELECT * EXCLUDE (previous_refund, forced) FROM priced_cases WHERE previous_refund IS NULL
