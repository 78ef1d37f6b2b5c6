SELECT sheet_id, code_no::INTEGER AS code_no, encounter_id, entry.icd10_code, entry.description,
    code_no = 1 AS is_primary
FROM (
    SELECT *, unnest(codes) AS entry, generate_subscripts(codes, 1) AS code_no FROM coding_sheets
)
