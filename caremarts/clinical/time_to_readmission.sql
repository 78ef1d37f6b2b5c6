WITH followed AS (
    SELECT discharge_disposition, next_admission,
        coalesce(next_admission, horizon) - discharge_date AS duration
    FROM (SELECT *, max(admission_date) OVER () AS horizon FROM stays)
    LEFT JOIN next_admissions USING (patient_id, discharge_date)
    WHERE admission_date <= discharge_date AND discharge_date < horizon
), steps AS (
    SELECT discharge_disposition, duration::INTEGER AS day_no, count(*) AS returned
    FROM followed WHERE next_admission IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT s.discharge_disposition, day_no, count(*) AS at_risk, returned
    FROM steps s JOIN followed f
        ON s.discharge_disposition IS NOT DISTINCT FROM f.discharge_disposition
        AND duration >= day_no
    GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk)
    OVER (PARTITION BY discharge_disposition ORDER BY day_no) AS still_out_share
FROM risks
