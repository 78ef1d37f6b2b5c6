SELECT
    main_code, admission_type,
    count(*) AS stay_count,
    avg(days) AS avg_days,
    stddev_samp(days) AS stddev_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (SELECT *, (discharge_date - admission_date)::INTEGER AS days FROM stays)
LEFT JOIN main_codes USING (encounter_id)
WHERE days IS NOT NULL
GROUP BY main_code, admission_type
