SELECT
    (SELECT coalesce(max(diagnosis_id), 0) FROM diagnoses)
        + row_number() OVER (ORDER BY encounter_id, code_no) AS diagnosis_id,
    encounter_id, icd10_code, description, is_primary::VARCHAR AS is_primary
FROM explode_codes
WHERE encounter_id NOT IN (SELECT encounter_id FROM diagnoses)
    AND sheet_id IN (SELECT max(sheet_id) FROM explode_codes GROUP BY encounter_id)
