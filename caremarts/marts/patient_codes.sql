-- The distinct codes in each patient's history.
SELECT DISTINCT patient_id, icd10_code
FROM encounters JOIN diagnoses USING (encounter_id)
WHERE icd10_code IS NOT NULL
