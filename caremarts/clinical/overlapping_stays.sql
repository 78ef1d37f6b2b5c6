WITH overnight AS (SELECT * FROM stays WHERE discharge_date > admission_date)
SELECT s.encounter_id, s.patient_id, count(*) AS overlap_count
FROM overnight s JOIN overnight o ON s.patient_id = o.patient_id
    AND s.encounter_id != o.encounter_id
    AND s.admission_date < o.discharge_date AND o.admission_date < s.discharge_date
GROUP BY ALL
