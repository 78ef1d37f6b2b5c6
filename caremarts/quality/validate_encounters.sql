SELECT * FROM (
    SELECT encounter_id, unnest([
        if(admission_date IS NULL, 'bad_admission', NULL),
        if(trim(discharge_text, ' ') != '' AND discharge_date IS NULL, 'bad_discharge', NULL),
        if(discharge_date < admission_date, 'discharge_before_admission', NULL),
        if(admission_type IN ('Emergency', 'Elective', 'Urgent', 'Newborn'), NULL, 'unknown_type'),
        if(discharge_date IS NULL OR trim(discharge_disposition, ' ') != '',
            NULL, 'missing_disposition'),
        if(admission_date < date_of_birth, 'before_birth', NULL)
    ]) AS rule_name
    FROM stays LEFT JOIN patients USING (patient_id)
)
WHERE rule_name IS NOT NULL
