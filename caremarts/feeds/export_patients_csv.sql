SELECT
    patient_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    date_of_birth, nullif(gender, '') AS gender, nullif(address, '') AS address,
    nullif(city, '') AS city, nullif(state, '') AS state, zip_code::VARCHAR AS zip_code,
    nullif(insurance_provider, '') AS insurance_provider
FROM patients
