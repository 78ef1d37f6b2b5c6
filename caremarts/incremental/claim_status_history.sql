WITH versions AS (
    SELECT claim_id, claim_status, changed_at, update_id FROM claim_updates
    UNION SELECT claim_id, claim_status, NULL, NULL FROM claims
), starts AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER w = 1 OR claim_status IS DISTINCT FROM lag(claim_status) OVER w
)
SELECT claim_id, (row_number() OVER w)::INTEGER AS period_no, claim_status,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST, update_id)
