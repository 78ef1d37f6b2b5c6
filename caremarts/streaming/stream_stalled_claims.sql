SELECT claim_id, last_changed_at, insurance_provider, billed_amount
FROM merge_claim_updates
WHERE claim_status = 'Pending'
    AND last_changed_at < (SELECT max(changed_at) FROM claim_updates) - INTERVAL 336 HOURS
