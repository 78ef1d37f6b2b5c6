WITH paid_stays AS (
    SELECT encounter_id, s.patient_id, admission_date, discharge_date,
        coalesce(sum(paid_amount), 0) AS paid
    FROM stays s LEFT JOIN claims USING (encounter_id)
    GROUP BY ALL
)
SELECT
    s.encounter_id,
    s.paid::DECIMAL(22, 2) AS stay_paid,
    count(f.encounter_id) AS followup_stays,
    coalesce(sum(f.paid), 0)::DECIMAL(22, 2) AS followup_paid
FROM paid_stays s LEFT JOIN paid_stays f ON s.patient_id = f.patient_id
    AND f.admission_date BETWEEN s.discharge_date + 1 AND s.discharge_date + 90
WHERE s.discharge_date >= s.admission_date
GROUP BY ALL
