WITH booked AS (
    SELECT * FROM readmission_risk JOIN patient_identity_clusters USING (patient_id)
)
SELECT s.encounter_id, s.patient_id, person_id, s.admission_date,
    p.encounter_id AS prev_encounter_id, p.patient_id AS prev_patient_id,
    (s.admission_date - p.discharge_date)::INTEGER AS days_since_prev_discharge
FROM booked s JOIN booked p USING (person_id)
WHERE p.patient_id != s.patient_id AND s.admission_date - p.discharge_date BETWEEN 0 AND 30
    AND p.admission_date <= p.discharge_date
    AND (p.admission_date, p.encounter_id) < (s.admission_date, s.encounter_id)
    AND NOT s.is_30_day_readmission
QUALIFY row_number() OVER (
    PARTITION BY s.encounter_id ORDER BY p.discharge_date DESC, p.admission_date, p.encounter_id
) = 1
