WITH marked AS (
    SELECT c.*, p.insurance_provider AS usual_payer,
        claim_status IN ('Paid', 'Partially Paid', 'Denied') AS is_decided,
        is_decided AND billed_amount + paid_amount IS NOT NULL AS is_priced
    FROM claims c LEFT JOIN patients p USING (patient_id)
)
SELECT
    insurance_provider,
    count(*) AS claim_count,
    count(*) FILTER (is_decided) AS decided_count,
    count(*) FILTER (claim_status = 'Denied') / nullif(decided_count, 0) AS denial_rate,
    (sum(paid_amount) FILTER (is_priced))::DOUBLE
        / nullif(sum(billed_amount) FILTER (is_priced), 0) AS collection_rate,
    count(*) FILTER (usual_payer != insurance_provider) AS other_payer_claims
FROM marked
GROUP BY insurance_provider
