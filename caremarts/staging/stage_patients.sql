SELECT * REPLACE (zip_code::VARCHAR AS zip_code) FROM patients
