WITH loads AS (
    SELECT d.patient_id, day, count(*) AS stays_in_year
    FROM (SELECT DISTINCT patient_id, admission_date AS day FROM stays) d
    JOIN stays s ON s.patient_id = d.patient_id AND s.admission_date BETWEEN day - 364 AND day
    GROUP BY ALL
)
SELECT patient_id, min(day) AS first_qualified, max(stays_in_year) AS peak_stays,
    first(day ORDER BY stays_in_year DESC, day) AS peak_date
FROM loads WHERE stays_in_year >= 4
GROUP BY ALL
