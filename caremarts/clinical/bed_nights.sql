SELECT encounter_id, night::INTEGER + 1 AS night_no, patient_id,
    admission_date + night::INTEGER AS night_date
FROM (SELECT *, unnest(range(discharge_date - admission_date)) AS night FROM stays)
