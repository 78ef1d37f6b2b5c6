SELECT encounter_id, patient_id, discharge_date, admission_type, discharge_disposition,
    attending_provider_id, admission_date, icd10_code, description
FROM stays LEFT JOIN primary_diagnoses USING (encounter_id)
