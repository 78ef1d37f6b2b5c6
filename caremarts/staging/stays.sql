-- One row per stay. The parsed dates take the original names; the text is kept beside them.
SELECT DISTINCT
    encounter_id, patient_id, admission_type, discharge_disposition, attending_provider_id,
    e.admission_date AS admission_text, a.strict_date AS admission_date,
    e.discharge_date AS discharge_text, d.lenient_date AS discharge_date
FROM encounters e
LEFT JOIN parsed_dates a ON a.date_text = e.admission_date
LEFT JOIN parsed_dates d ON d.date_text = e.discharge_date
