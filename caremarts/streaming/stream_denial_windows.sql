SELECT
    insurance_provider,
    changed_at::DATE - days_back::INTEGER AS window_start,
    count(*) AS decisions,
    count(*) FILTER (claim_status = 'Denied') AS denials,
    denials / decisions AS denial_rate
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_back FROM claim_updates)
WHERE claim_status IN ('Paid', 'Partially Paid', 'Denied')
GROUP BY 1, 2
