SELECT
    p.patient_id, stay_count, first_admission, last_admission, bed_days, distinct_codes,
    total_billed, total_paid
FROM patients p,
LATERAL (
    SELECT count(*) AS stay_count,
        min(admission_date) AS first_admission,
        max(admission_date) AS last_admission,
        coalesce(sum(greatest(discharge_date - admission_date, 0)), 0)::BIGINT AS bed_days
    FROM stays WHERE patient_id = p.patient_id
),
LATERAL (SELECT count(*) AS distinct_codes FROM patient_codes WHERE patient_id = p.patient_id),
LATERAL (
    SELECT coalesce(sum(billed_amount), 0)::DECIMAL(22, 2) AS total_billed,
        coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
    FROM claims WHERE patient_id = p.patient_id
)
