-- Names and addresses without outer spaces, with A to Z lower-cased, and null if empty.
SELECT patient_id, date_of_birth, zip_code, nullif(translate(
    trim(COLUMNS(['first_name', 'last_name', 'address']), ' '),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
), '')
FROM patients
