SELECT
    insurance_provider,
    (row_number() OVER (
        PARTITION BY insurance_provider ORDER BY sum(billed_amount) DESC, main_code
    ))::INTEGER AS rank_no,
    main_code, count(*) AS claim_count, sum(billed_amount)::DECIMAL(22, 2) AS total_billed
FROM claims JOIN main_codes USING (encounter_id)
WHERE billed_amount IS NOT NULL AND main_code IS NOT NULL
GROUP BY insurance_provider, main_code
QUALIFY rank_no <= 10
