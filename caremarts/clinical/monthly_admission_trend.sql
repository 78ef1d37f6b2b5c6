WITH calendar AS (
    SELECT admission_type, unnest((
        SELECT generate_series(
            date_trunc('month', min(admission_date)), max(admission_date), INTERVAL 1 MONTH)
        FROM stays
    ))::DATE AS month_start
    FROM (SELECT DISTINCT admission_type FROM stays WHERE admission_date IS NOT NULL)
), monthly AS (
    SELECT c.admission_type, month_start, count(encounter_id) AS admissions
    FROM calendar c LEFT JOIN stays s ON c.admission_type IS NOT DISTINCT FROM s.admission_type
        AND date_trunc('month', admission_date) = month_start
    GROUP BY ALL
)
SELECT *,
    avg(admissions) OVER (w ROWS 2 PRECEDING) AS avg_3_months,
    admissions / nullif(lag(admissions, 12) OVER w, 0) - 1 AS yearly_change
FROM monthly
WINDOW w AS (PARTITION BY admission_type ORDER BY month_start)
