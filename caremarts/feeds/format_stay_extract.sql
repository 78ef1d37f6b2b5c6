SELECT
    encounter_id,
    printf('ENC%03d', encounter_id) AS stay_ref,
    printf('PAT%03d', patient_id) AS patient_ref,
    if(is_us, strftime(admission_date, '%m/%d/%Y'), admission_date::VARCHAR) AS admission_text,
    if(is_us, strftime(discharge_date, '%m/%d/%Y'), discharge_date::VARCHAR) AS discharge_text
FROM (SELECT *, admission_date IS NOT NULL AND admission_text LIKE '%/%' AS is_us FROM stays)
