-- uses: reason_mapping_upsert
SELECT * FROM reason_mapping_upsert WHERE reviewed = false OR cause_category = 'unbekannt'
