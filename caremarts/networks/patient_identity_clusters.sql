WITH RECURSIVE links AS (
    SELECT a.patient_id AS a, b.patient_id AS b
    FROM comparable_patients a JOIN comparable_patients b USING (date_of_birth)
    WHERE (a.first_name = b.first_name AND (a.last_name = b.last_name OR a.address = b.address))
        OR (a.last_name = b.last_name AND a.address = b.address)
), reach AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION SELECT patient_id, b FROM reach JOIN links ON a = other
)
SELECT patient_id, min(other) AS person_id, count(*) AS record_count FROM reach GROUP BY ALL
