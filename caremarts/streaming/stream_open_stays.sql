SELECT department, count(*) AS open_stays,
    count(*) FILTER (admission_type = 'Emergency') AS emergency_stays
FROM updated_encounters LEFT JOIN providers ON provider_id = attending_provider_id
WHERE coalesce(trim(discharge_date, ' '), '') = ''
GROUP BY ALL
