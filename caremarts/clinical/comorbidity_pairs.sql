WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY icd10_code) AS holders
    FROM (SELECT DISTINCT encounter_id, icd10_code FROM diagnoses WHERE icd10_code IS NOT NULL)
)
SELECT
    a.icd10_code AS code_a, b.icd10_code AS code_b, count(*) AS together,
    a.holders AS stays_a, b.holders AS stays_b,
    count(*) * (SELECT count(DISTINCT encounter_id) FROM sets) / (a.holders * b.holders) AS lift
FROM sets a JOIN sets b ON a.encounter_id = b.encounter_id AND a.icd10_code < b.icd10_code
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
