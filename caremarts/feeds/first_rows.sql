SELECT (row_number() OVER (ORDER BY patient_id))::INTEGER AS row_no, patient_id
FROM patients ORDER BY patient_id LIMIT 5
