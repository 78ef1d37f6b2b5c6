SELECT * FROM (
    SELECT claim_id, unnest([
        if(billed_amount > 0, NULL, 'bad_billed'),
        if(claim_status IN ('Paid', 'Partially Paid', 'Denied', 'Pending'), NULL, 'unknown_status'),
        if(allowed_amount > billed_amount, 'allowed_over_billed', NULL),
        if(paid_amount > allowed_amount, 'paid_over_allowed', NULL),
        if(claim_status = 'Denied' AND (allowed_amount = 0 AND paid_amount = 0) IS NOT TRUE,
            'denied_not_zero', NULL),
        if(claim_status = 'Pending' AND coalesce(allowed_amount, paid_amount) IS NOT NULL,
            'pending_with_amount', NULL),
        if(claim_status IN ('Paid', 'Partially Paid') AND allowed_amount + paid_amount IS NULL,
            'paid_without_amount', NULL)
    ]) AS rule_name
    FROM claims
)
WHERE rule_name IS NOT NULL
