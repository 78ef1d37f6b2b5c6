SELECT
    icd10_code, description, insurance_provider,
    sum(billed_amount)::DOUBLE AS total_billed,
    sum(allowed_amount)::DOUBLE AS total_allowed,
    sum(paid_amount)::DOUBLE AS total_paid
FROM merge_claim_updates LEFT JOIN primary_diagnoses USING (encounter_id)
GROUP BY ALL
