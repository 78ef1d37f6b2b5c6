WITH coded AS (
    SELECT encounter_id, icd10_code FROM primary_diagnoses
    UNION ALL SELECT encounter_id, icd10_code FROM backfill_late_coding WHERE is_primary = 'true'
), facts AS (
    SELECT encounter_id, 1 AS stay, a.strict_date - lag(d.lenient_date) OVER (
        PARTITION BY patient_id ORDER BY a.strict_date NULLS FIRST, encounter_id
    ) <= 30 AS is_return
    FROM updated_encounters e
    LEFT JOIN parsed_dates a ON a.date_text = e.admission_date
    LEFT JOIN parsed_dates d ON d.date_text = e.discharge_date
    UNION ALL BY NAME SELECT encounter_id, billed_amount, paid_amount FROM merge_claim_updates
)
SELECT icd10_code, count(stay) AS stay_count, count(*) FILTER (is_return) AS readmissions,
    sum(billed_amount)::DECIMAL(22, 2) AS total_billed,
    sum(paid_amount)::DECIMAL(22, 2) AS total_paid
FROM facts LEFT JOIN coded USING (encounter_id)
GROUP BY icd10_code
