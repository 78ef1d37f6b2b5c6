WITH counted AS (
    SELECT department, admission_date, discharge_date
    FROM stays LEFT JOIN providers ON provider_id = attending_provider_id
    WHERE admission_date IS NOT NULL
        AND (discharge_date IS NULL OR discharge_date >= admission_date)
), calendar AS (
    SELECT department, unnest((
        SELECT generate_series(min(admission_date), max(admission_date), INTERVAL 1 DAY)
        FROM counted
    ))::DATE AS census_date
    FROM (SELECT DISTINCT department FROM counted)
)
SELECT
    c.department, census_date,
    count(*) FILTER (admission_date = census_date) AS admissions,
    count(*) FILTER (discharge_date = census_date) AS discharges,
    count(*) FILTER (
        admission_date <= census_date AND (discharge_date IS NULL OR discharge_date > census_date)
    ) AS occupied
FROM calendar c JOIN counted s ON c.department IS NOT DISTINCT FROM s.department
GROUP BY 1, 2
