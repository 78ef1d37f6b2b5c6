SELECT
    main_code,
    count(*) AS claim_count,
    regr_intercept(billed_amount, days) AS base_charge,
    regr_slope(billed_amount, days) AS charge_per_day,
    if(count(DISTINCT billed_amount) > 1, corr(billed_amount, days) ** 2, NULL) AS r_squared
FROM claims
JOIN (SELECT encounter_id, discharge_date - admission_date AS days FROM stays) USING (encounter_id)
LEFT JOIN main_codes USING (encounter_id)
WHERE billed_amount > 0 AND days >= 0
GROUP BY main_code
HAVING count(*) >= 10 AND count(DISTINCT days) > 1
