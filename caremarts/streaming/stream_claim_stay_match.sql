SELECT claim_id, encounter_id, billed_amount, admission_date, admission_type,
    c.patient_id = s.patient_id AS same_patient
FROM claims c JOIN stays s USING (encounter_id)
