-- Every date text of the stay feeds, as read by the admission rule and by the discharge rule.
SELECT
    date_text,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}')
            THEN try_strptime(date_text, '%m/%d/%Y')
    END::DATE AS strict_date,
    try_strptime(
        parts.y || '-' || coalesce(nullif(parts.m, ''), '1')
            || '-' || coalesce(nullif(parts.d, ''), '1'),
        '%Y-%m-%d'
    )::DATE AS lenient_date
FROM (
    SELECT date_text, regexp_extract(
        date_text,
        '(?s)^[[:cntrl:] ]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[[:cntrl:] ]*$',
        ['y', 'm', 'd']
    ) AS parts
    FROM (
        SELECT unnest([admission_date, discharge_date]) AS date_text FROM encounters
        UNION SELECT unnest([admission_date, discharge_date]) FROM encounter_updates
    )
)
