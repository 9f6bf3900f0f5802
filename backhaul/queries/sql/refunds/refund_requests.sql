-- uses: needed_quotes
SELECT * EXCLUDE (previous_refund) FROM needed_quotes WHERE previous_refund IS NULL
