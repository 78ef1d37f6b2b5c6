SELECT encounter_id, patient_id, discharge_text AS discharge_date, admission_type,
    discharge_disposition, attending_provider_id, admission_date
FROM stays
