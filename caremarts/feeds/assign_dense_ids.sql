SELECT encounter_id, admission_date,
    row_number() OVER (ORDER BY admission_date NULLS FIRST, encounter_id) AS stay_no
FROM stays
