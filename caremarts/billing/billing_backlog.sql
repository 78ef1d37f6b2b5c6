SELECT
    encounter_id, discharge_date,
    encounter_id NOT IN (SELECT encounter_id FROM diagnoses) AS is_uncoded,
    encounter_id NOT IN (SELECT encounter_id FROM claims) AS is_unbilled,
    ((SELECT max(admission_date) FROM stays) - discharge_date)::INTEGER AS days_waiting
FROM stays
WHERE discharge_date IS NOT NULL AND encounter_id NOT IN (
    SELECT encounter_id FROM diagnoses INTERSECT SELECT encounter_id FROM claims
)
