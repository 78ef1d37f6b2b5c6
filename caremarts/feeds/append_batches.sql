SELECT *, 'snapshot' AS batch_name FROM encounters
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_cancelled), 'updates'
FROM encounter_updates WHERE NOT is_cancelled
