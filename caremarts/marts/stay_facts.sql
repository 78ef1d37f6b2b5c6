SELECT
    encounter_id, patient_id, admission_date,
    (discharge_date - admission_date)::INTEGER AS length_of_stay_days,
    main_code, date_of_birth, gender, state, specialty, department,
    (SELECT count(*) FROM diagnoses d WHERE d.encounter_id = s.encounter_id) AS diagnosis_count,
    coalesce(claims, 0) AS claim_count,
    billed::DECIMAL(22, 2) AS total_billed,
    paid::DECIMAL(22, 2) AS total_paid
FROM stays s
LEFT JOIN main_codes USING (encounter_id)
LEFT JOIN patients USING (patient_id)
LEFT JOIN providers ON provider_id = attending_provider_id
LEFT JOIN (
    SELECT encounter_id, count(*) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid
    FROM claims GROUP BY ALL
) USING (encounter_id)
