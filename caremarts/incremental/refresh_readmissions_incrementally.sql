WITH rebuilt AS (
    SELECT
        encounter_id, patient_id, a.strict_date AS admission_date, d.lenient_date AS discharge_date,
        lag(d.lenient_date) OVER (
            PARTITION BY patient_id ORDER BY a.strict_date NULLS FIRST, encounter_id
        ) AS prev_discharge_date,
        (a.strict_date - prev_discharge_date)::INTEGER AS days_since_prev_discharge,
        coalesce(days_since_prev_discharge <= 30, false) AS is_30_day_readmission
    FROM updated_encounters e
    LEFT JOIN parsed_dates a ON a.date_text = e.admission_date
    LEFT JOIN parsed_dates d ON d.date_text = e.discharge_date
)
SELECT *,
    if(encounter_id IN (SELECT encounter_id FROM encounters), 'update', 'insert') AS change_type
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM readmission_risk)
UNION ALL
SELECT *, 'delete' FROM readmission_risk ANTI JOIN rebuilt USING (encounter_id)
