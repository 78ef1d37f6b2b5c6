-- The patient's first admission strictly after each day on which they were discharged.
SELECT d.patient_id, d.discharge_date, min(a.admission_date) AS next_admission
FROM (SELECT DISTINCT patient_id, discharge_date FROM stays) d
JOIN (SELECT DISTINCT patient_id, admission_date FROM stays) a
    ON a.patient_id = d.patient_id AND a.admission_date > d.discharge_date
GROUP BY ALL
