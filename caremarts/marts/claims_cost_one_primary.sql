SELECT
    main_code AS icd10_code, main_description AS description, insurance_provider,
    count(*) AS claim_count,
    sum(billed_amount)::DOUBLE AS total_billed,
    sum(allowed_amount)::DOUBLE AS total_allowed,
    sum(paid_amount)::DOUBLE AS total_paid
FROM claims LEFT JOIN main_codes USING (encounter_id)
GROUP BY ALL
