SELECT
    claim_id,
    CASE claim_status
        WHEN 'Denied' THEN 0
        WHEN 'Pending' THEN NULL
        ELSE round(billed_amount * allowed_rate, 2)
    END::DECIMAL(16, 2) AS expected_allowed,
    CASE claim_status
        WHEN 'Denied' THEN 0
        WHEN 'Paid' THEN round(expected_allowed * paid_rate, 2)
        ELSE round(expected_allowed * partial_rate, 2)
    END::DECIMAL(16, 2) AS expected_paid,
    (expected_paid - paid_amount)::DECIMAL(16, 2) AS shortfall
FROM claims LEFT JOIN payer_rates USING (insurance_provider)
