SELECT encounter_id, patient_id, discharge_date, admission_type, discharge_disposition,
    attending_provider_id, strict_date AS admission_date
FROM updated_encounters e LEFT JOIN parsed_dates ON date_text = e.admission_date
