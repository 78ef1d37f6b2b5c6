SELECT 'stay_without_patient' AS finding, encounter_id AS row_id
FROM encounters ANTI JOIN patients USING (patient_id)
UNION SELECT 'stay_without_provider', encounter_id
FROM encounters ANTI JOIN providers ON provider_id = attending_provider_id
WHERE attending_provider_id IS NOT NULL
UNION SELECT 'diagnosis_without_stay', diagnosis_id
FROM diagnoses ANTI JOIN encounters USING (encounter_id)
UNION SELECT 'claim_without_stay', claim_id FROM claims ANTI JOIN encounters USING (encounter_id)
UNION SELECT 'claim_without_patient', claim_id FROM claims ANTI JOIN patients USING (patient_id)
UNION SELECT 'claim_patient_differs', claim_id
FROM claims c JOIN encounters e USING (encounter_id) WHERE c.patient_id != e.patient_id
