SELECT *, NULL::TIMESTAMP AS last_changed_at FROM claims ANTI JOIN claim_updates USING (claim_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at), changed_at
FROM claim_updates
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, update_id DESC) = 1
