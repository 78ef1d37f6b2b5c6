WITH finished AS (
    SELECT * FROM stays WHERE discharge_date >= admission_date
), starts AS (
    SELECT DISTINCT patient_id, admission_date AS start_date
    FROM finished s
    WHERE NOT EXISTS (
        SELECT 1 FROM finished o
        WHERE o.patient_id = s.patient_id
            AND o.admission_date < s.admission_date AND o.discharge_date >= s.admission_date
    )
), episodes AS (
    SELECT s.patient_id, start_date, max(discharge_date) AS end_date, count(*) AS stay_count
    FROM finished s
    ASOF JOIN starts e ON s.patient_id = e.patient_id AND s.admission_date >= e.start_date
    GROUP BY ALL
)
SELECT patient_id, (row_number() OVER w)::INTEGER AS episode_no, start_date, end_date, stay_count,
    (start_date - lag(end_date) OVER w)::INTEGER AS days_since_prev_episode
FROM episodes
WINDOW w AS (PARTITION BY patient_id ORDER BY start_date)
