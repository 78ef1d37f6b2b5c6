WITH bills AS (
    SELECT claim_id, main_code, billed_amount
    FROM claims LEFT JOIN main_codes USING (encounter_id) WHERE billed_amount > 0
), quartiles AS (
    SELECT main_code AS code,
        list(billed_amount ORDER BY billed_amount)[(count(*) + 3) // 4] AS q1,
        list(billed_amount ORDER BY billed_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM bills GROUP BY main_code HAVING count(*) >= 10
)
SELECT bills.*, (q3 + 3 * (q3 - q1))::DECIMAL(16, 2) AS upper_fence
FROM bills JOIN quartiles ON main_code IS NOT DISTINCT FROM code
WHERE billed_amount > q3 + 3 * (q3 - q1)
