WITH deaths AS (
    SELECT patient_id, encounter_id AS death_encounter_id, discharge_date AS died_on
    FROM stays
    WHERE lower(trim(discharge_disposition, ' ')) = 'expired'
        AND discharge_date >= coalesce(admission_date, discharge_date)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY discharge_date, encounter_id) = 1
)
SELECT encounter_id, patient_id, admission_date, death_encounter_id,
    (admission_date - died_on)::INTEGER AS days_after_death,
    count(*) OVER (PARTITION BY patient_id) AS patient_stays_after
FROM stays JOIN deaths USING (patient_id)
WHERE admission_date > died_on
