SELECT
    grouping(insurance_provider, claim_status, chapter)::INTEGER AS rolled_up,
    insurance_provider, claim_status, chapter,
    count(*) AS claim_count,
    sum(billed_amount)::DECIMAL(22, 2) AS total_billed,
    sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed,
    sum(paid_amount)::DECIMAL(22, 2) AS total_paid
FROM (
    SELECT *, nullif(substring(main_code, 1, 1), '') AS chapter
    FROM claims LEFT JOIN main_codes USING (encounter_id)
)
GROUP BY CUBE (insurance_provider, claim_status, chapter)
HAVING count(*) > 0
