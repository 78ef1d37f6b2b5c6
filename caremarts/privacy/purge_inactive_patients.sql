WITH owned AS (
    SELECT claim_id, claim_status, patient_id FROM claims
    UNION SELECT claim_id, claim_status, s.patient_id FROM claims JOIN stays s USING (encounter_id)
), inactive AS (
    SELECT patient_id FROM stays
    EXCEPT SELECT patient_id FROM stays WHERE (discharge_date < '2024-07-01') IS NOT TRUE
    EXCEPT SELECT patient_id FROM owned WHERE claim_status = 'Pending'
)
SELECT 'patients' AS table_name, patient_id AS row_id FROM patients JOIN inactive USING (patient_id)
UNION SELECT 'encounters', encounter_id FROM stays JOIN inactive USING (patient_id)
UNION SELECT 'claims', claim_id FROM owned JOIN inactive USING (patient_id)
UNION SELECT 'diagnoses', diagnosis_id
FROM diagnoses JOIN stays USING (encounter_id) JOIN inactive USING (patient_id)
