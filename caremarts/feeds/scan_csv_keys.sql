SELECT file_name, trim(split_part(line_text, ',', 1), '"')::BIGINT AS encounter_id
FROM encounter_lines
WHERE regexp_matches(line_text, '^(\d{1,18}|"\d{1,18}"),')
