-- The raw stays once every update is applied.
SELECT DISTINCT * FROM encounters ANTI JOIN encounter_updates USING (encounter_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_cancelled)
FROM encounter_updates
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_cancelled
