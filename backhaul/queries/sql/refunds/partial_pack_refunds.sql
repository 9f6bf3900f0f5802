-- uses: priced_packs
SELECT * EXCLUDE (previous_refund) FROM priced_packs WHERE previous_refund IS NULL
