SELECT
    icd10_code, description, admission_type,
    round(10 * sum(discharge_date - admission_date) / count(*)) / 10 + 0 AS avg_length_of_stay_days
FROM stays LEFT JOIN primary_diagnoses USING (encounter_id)
WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
GROUP BY ALL
