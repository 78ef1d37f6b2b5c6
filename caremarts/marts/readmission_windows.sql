SELECT
    encounter_id, patient_id, days_since_prev_discharge,
    coalesce(days_since_prev_discharge BETWEEN 0 AND 7, false) AS is_7_day_readmission,
    coalesce(days_since_prev_discharge BETWEEN 0 AND 30, false) AS is_30_day_readmission,
    coalesce(days_since_prev_discharge BETWEEN 0 AND 90, false) AS is_90_day_readmission
FROM readmission_risk
