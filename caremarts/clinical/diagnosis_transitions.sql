WITH steps AS (
    SELECT lag(main_code) OVER w AS from_code, main_code AS to_code,
        admission_date - lag(admission_date) OVER w AS days
    FROM stays LEFT JOIN main_codes USING (encounter_id)
    WHERE admission_date IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, encounter_id)
)
SELECT from_code, to_code, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS share,
    avg(days) AS avg_days_between
FROM steps WHERE from_code IS NOT NULL AND to_code IS NOT NULL
GROUP BY from_code, to_code
