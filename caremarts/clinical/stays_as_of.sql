SELECT
    encounter_id, patient_id, admission_date,
    if(is_open, NULL, discharge_date) AS discharge_date,
    if(is_open, NULL, discharge_disposition) AS discharge_disposition,
    is_open
FROM (SELECT *, discharge_date IS NULL OR discharge_date > DATE '2025-06-30' AS is_open FROM stays)
WHERE admission_date <= DATE '2025-06-30'
