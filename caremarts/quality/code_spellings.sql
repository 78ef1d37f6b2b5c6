WITH keyed AS (
    SELECT *,
        translate(icd10_code, 'abcdefghijklmnopqrstuvwxyz. ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key
    FROM diagnoses
), codes AS (
    SELECT DISTINCT ON (key) key, icd10_code AS usual_code
    FROM keyed GROUP BY ALL ORDER BY count(*) DESC, icd10_code
), labels AS (
    SELECT DISTINCT ON (key) key, description AS usual_description
    FROM keyed WHERE trim(description, ' ') != '' GROUP BY ALL ORDER BY count(*) DESC, description
)
SELECT icd10_code, count(*) AS row_count, usual_code, usual_description
FROM keyed JOIN codes USING (key) LEFT JOIN labels USING (key)
WHERE key != ''
GROUP BY ALL
