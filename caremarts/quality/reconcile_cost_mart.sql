WITH counted AS (
    SELECT insurance_provider, coalesce(billed_amount, 0) AS billed,
        (SELECT count(*) FROM primary_diagnoses d WHERE d.encounter_id = c.encounter_id) AS k
    FROM claims c
)
SELECT
    insurance_provider,
    count(*) AS claim_count,
    count(*) FILTER (k = 0) AS uncoded_claims,
    count(*) FILTER (k > 1) AS repeated_claims,
    sum(billed)::DECIMAL(22, 2) AS source_billed,
    sum(billed * greatest(k, 1))::DECIMAL(22, 2) AS mart_billed,
    (mart_billed - source_billed)::DECIMAL(22, 2) AS overcount
FROM counted
GROUP BY insurance_provider
