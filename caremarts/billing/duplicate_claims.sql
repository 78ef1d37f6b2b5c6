SELECT
    c.claim_id, min(o.claim_id) AS original_claim_id, c.encounter_id, c.billed_amount,
    coalesce(bool_or(c.paid_amount > 0 AND o.paid_amount > 0), false) AS paid_twice
FROM claims c JOIN claims o ON o.claim_id < c.claim_id
    AND o.encounter_id = c.encounter_id AND o.billed_amount = c.billed_amount
    AND o.insurance_provider IS NOT DISTINCT FROM c.insurance_provider
GROUP BY ALL
