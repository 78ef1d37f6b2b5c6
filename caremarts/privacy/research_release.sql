WITH described AS (
    SELECT *, (floor(year(date_of_birth) / 10) * 10)::INTEGER AS decade
    FROM stays LEFT JOIN patients USING (patient_id) LEFT JOIN main_codes USING (encounter_id)
), judged AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY decade, gender, state) < 5 AS is_rare
    FROM described
)
SELECT sha256('study-42:stay:' || encounter_id) AS stay_token,
    sha256('study-42:patient:' || patient_id) AS patient_token,
    if(is_rare, NULL, decade) AS birth_decade,
    if(is_rare, NULL, gender) AS gender,
    if(is_rare, NULL, state) AS state,
    is_rare AS is_suppressed,
    year(admission_date)::INTEGER AS admission_year,
    (discharge_date - admission_date)::INTEGER AS length_of_stay_days,
    main_code
FROM judged
