WITH bills AS (
    SELECT insurance_provider, main_code,
        if(year(admission_date) = 2024, billed_amount, NULL) AS base_bill,
        if(year(admission_date) = 2025, billed_amount, NULL) AS new_bill
    FROM claims JOIN stays USING (encounter_id) LEFT JOIN main_codes USING (encounter_id)
    WHERE billed_amount > 0
), priced AS (
    SELECT *, coalesce(
        avg(base_bill) OVER (PARTITION BY insurance_provider, main_code),
        avg(base_bill) OVER (PARTITION BY insurance_provider)
    ) AS base_price
    FROM bills
), payers AS (
    SELECT insurance_provider, count(base_bill) AS base_claims, count(new_bill) AS new_claims,
        sum(base_bill)::DECIMAL(22, 2) AS base_billed, sum(new_bill)::DECIMAL(22, 2) AS new_billed,
        sum(base_price) FILTER (new_bill IS NOT NULL) AS expected
    FROM priced
    GROUP BY insurance_provider
)
SELECT * EXCLUDE (expected), new_claims / base_claims AS volume_index,
    (expected / new_claims) / (base_billed / base_claims) AS mix_index,
    new_billed / expected AS price_index
FROM payers
WHERE base_claims > 0 AND new_claims > 0
