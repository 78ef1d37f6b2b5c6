SELECT * FROM diagnoses WHERE is_primary = 'true'
