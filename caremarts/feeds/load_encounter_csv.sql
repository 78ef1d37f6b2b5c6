WITH matched AS (
    SELECT line_id, regexp_extract(
        line_text,
        '^(\d{1,18}|"\d{1,18}"),(\d{1,18}|"\d{1,18}")'
            || repeat(',("(?:[^"]|"")*"|[^",]*)', 5) || '$',
        ['a', 'b', 'c', 'd', 'e', 'f', 'g']
    ) AS m
    FROM encounter_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'encounter_id,')
), unquoted AS (
    SELECT line_id, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g]
    ] AS fields
    FROM matched
)
SELECT
    line_id, fields[1] IS NOT NULL AS is_valid,
    fields[1]::BIGINT AS encounter_id, fields[2]::BIGINT AS patient_id,
    fields[3] AS admission_date, fields[4] AS discharge_date, fields[5] AS admission_type,
    fields[6] AS discharge_disposition, fields[7] AS attending_provider_id
FROM unquoted
