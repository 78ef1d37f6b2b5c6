SELECT
    encounter_id, admission_date,
    round(
        avg(discharge_date - admission_date) OVER (PARTITION BY main_code, admission_type)
    )::INTEGER AS expected_days,
    admission_date + expected_days AS expected_discharge_date
FROM stays LEFT JOIN main_codes USING (encounter_id)
QUALIFY admission_date IS NOT NULL AND discharge_date IS NULL
