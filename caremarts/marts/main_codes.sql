-- The main diagnosis of each coded stay: its primary one with the lowest id.
SELECT encounter_id, icd10_code AS main_code, description AS main_description
FROM diagnoses
WHERE is_primary = 'true'
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_id) = 1
