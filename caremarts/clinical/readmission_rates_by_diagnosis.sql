SELECT
    main_code,
    count(*) AS index_stays,
    count(*) FILTER (next_admission - discharge_date <= 30) AS readmitted,
    readmitted / index_stays AS readmission_rate
FROM stays
LEFT JOIN main_codes USING (encounter_id)
LEFT JOIN next_admissions USING (patient_id, discharge_date)
WHERE discharge_date BETWEEN admission_date AND (SELECT max(admission_date) - 30 FROM stays)
GROUP BY main_code
