SELECT
    insurance_provider,
    count(*) AS claim_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid,
    count(*) FILTER (is_30_day_readmission) AS readmission_claims,
    coalesce(sum(billed_amount) FILTER (is_30_day_readmission), 0)::DECIMAL(22, 2)
        AS readmission_billed,
    coalesce(sum(paid_amount) FILTER (is_30_day_readmission), 0)::DECIMAL(22, 2)
        AS readmission_paid
FROM claims LEFT JOIN readmission_risk USING (encounter_id)
GROUP BY insurance_provider
