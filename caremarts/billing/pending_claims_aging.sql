WITH aged AS (
    SELECT insurance_provider, coalesce(billed_amount, 0) AS billed,
        (SELECT max(admission_date) FROM stays) - discharge_date AS days
    FROM claims LEFT JOIN stays USING (encounter_id)
    WHERE claim_status = 'Pending'
)
SELECT
    insurance_provider,
    count(*) AS pending_claims,
    sum(if(days <= 30, billed, 0))::DECIMAL(22, 2) AS up_to_30,
    sum(if(days > 30 AND days <= 90, billed, 0))::DECIMAL(22, 2) AS days_31_to_90,
    sum(if(days > 90 AND days <= 365, billed, 0))::DECIMAL(22, 2) AS days_91_to_365,
    sum(if(days > 365, billed, 0))::DECIMAL(22, 2) AS over_365,
    sum(if(days IS NULL, billed, 0))::DECIMAL(22, 2) AS undated
FROM aged
GROUP BY insurance_provider
