WITH support AS (
    SELECT greatest(5, ceil(count(DISTINCT patient_id) / 200)) FROM patient_codes
), ones AS (
    SELECT * FROM patient_codes
    QUALIFY count(*) OVER (PARTITION BY icd10_code) >= (FROM support)
), twos AS (
    SELECT patient_id, [a.icd10_code, b.icd10_code] AS codes
    FROM ones a JOIN ones b USING (patient_id) WHERE a.icd10_code < b.icd10_code
    QUALIFY count(*) OVER (PARTITION BY a.icd10_code, b.icd10_code) >= (FROM support)
), threes AS (
    SELECT patient_id, list_append(t.codes, icd10_code) AS codes
    FROM twos t JOIN ones USING (patient_id) WHERE t.codes[2] < icd10_code
    QUALIFY count(*) OVER (PARTITION BY t.codes, icd10_code) >= (FROM support)
), fours AS (
    SELECT patient_id, list_append(t.codes, icd10_code) AS codes
    FROM threes t JOIN ones USING (patient_id) WHERE t.codes[3] < icd10_code
    QUALIFY count(*) OVER (PARTITION BY t.codes, icd10_code) >= (FROM support)
)
SELECT codes, len(codes)::INTEGER AS set_size, count(*) AS patient_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes
