WITH records AS (
    SELECT *,
        (SELECT count(*) FROM stays s WHERE s.patient_id = p.patient_id) AS own_stays,
        (SELECT count(*) FROM claims c WHERE c.patient_id = p.patient_id) AS own_claims,
        row_number() OVER (
            PARTITION BY person_id ORDER BY coalesce(trim(address, ' ') != '', false), patient_id
        ) AS home_rank
    FROM patients p JOIN patient_identity_clusters USING (patient_id)
)
SELECT person_id, count(*) AS record_count,
    arg_max(first_name, patient_id) FILTER (trim(first_name, ' ') != '') AS first_name,
    arg_max(last_name, patient_id) FILTER (trim(last_name, ' ') != '') AS last_name,
    min(date_of_birth) AS date_of_birth,
    arg_max(gender, patient_id) FILTER (trim(gender, ' ') != '') AS gender,
    last(address ORDER BY home_rank) AS address,
    last(city ORDER BY home_rank) AS city,
    last(state ORDER BY home_rank) AS state,
    last(zip_code ORDER BY home_rank)::VARCHAR AS zip_code,
    arg_max(insurance_provider, patient_id) FILTER (trim(insurance_provider, ' ') != '')
        AS insurance_provider,
    sum(own_stays)::BIGINT AS stay_count, sum(own_claims)::BIGINT AS claim_count
FROM records
GROUP BY person_id
