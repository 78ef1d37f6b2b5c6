SELECT
    insurance_provider,
    count(*) AS denied_claims,
    count(*) FILTER (is_paid) AS overturned_claims,
    overturned_claims / denied_claims AS overturn_rate,
    coalesce(sum(paid_amount) FILTER (is_paid), 0)::DECIMAL(22, 2) AS recovered,
    coalesce(sum(billed_amount) FILTER (claim_status = 'Denied'), 0)::DECIMAL(22, 2) AS still_denied
FROM (SELECT *, claim_status IN ('Paid', 'Partially Paid') AS is_paid FROM merge_claim_updates)
WHERE claim_id IN (
    SELECT claim_id FROM claims WHERE claim_status = 'Denied'
    UNION SELECT claim_id FROM claim_updates WHERE claim_status = 'Denied'
)
GROUP BY insurance_provider
