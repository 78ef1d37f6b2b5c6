WITH counted AS (
    SELECT state, gender, year(date_of_birth) // 10 AS decade,
        (SELECT count(*) FROM stays s WHERE s.patient_id = p.patient_id) AS stay_count
    FROM patients p
)
SELECT
    state,
    count(*) AS patient_count,
    sum(stay_count)::BIGINT AS observed_stays,
    sum(norm) AS expected_stays,
    sum(stay_count) / nullif(sum(norm), 0) AS admission_ratio
FROM (SELECT *, avg(stay_count) OVER (PARTITION BY decade, gender) AS norm FROM counted)
GROUP BY state
