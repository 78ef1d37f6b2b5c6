SELECT
    encounter_id, patient_id, admission_date, discharge_date,
    lag(discharge_date) OVER (
        PARTITION BY patient_id ORDER BY admission_date NULLS FIRST, encounter_id
    ) AS prev_discharge_date,
    (admission_date - prev_discharge_date)::INTEGER AS days_since_prev_discharge,
    coalesce(days_since_prev_discharge <= 30, false) AS is_30_day_readmission
FROM stays
