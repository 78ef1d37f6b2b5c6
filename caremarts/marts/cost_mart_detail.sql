SELECT claim_id, diagnosis_id, claims.* EXCLUDE (claim_id), icd10_code, description
FROM claims LEFT JOIN primary_diagnoses USING (encounter_id)
