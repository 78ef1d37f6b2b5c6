SELECT
    patient_id,
    if(p.zip_code BETWEEN 0 AND 9999, printf('%05d', p.zip_code), p.zip_code::VARCHAR) AS zip_code,
    coalesce(p.zip_code BETWEEN 0 AND 9999, false) AS was_padded
FROM patients p
