WITH counted AS (
    SELECT *, discharge_date - admission_date AS days,
        avg(discharge_date - admission_date) OVER (PARTITION BY main_code) AS norm
    FROM stays LEFT JOIN main_codes USING (encounter_id)
    WHERE discharge_date >= admission_date
)
SELECT
    provider_id,
    count(encounter_id) AS stay_count,
    count(DISTINCT patient_id) AS patient_count,
    avg(days) AS avg_days,
    avg(norm) AS expected_days,
    avg(days) / nullif(avg(norm), 0) AS los_index
FROM providers LEFT JOIN counted ON provider_id = attending_provider_id
GROUP BY provider_id
