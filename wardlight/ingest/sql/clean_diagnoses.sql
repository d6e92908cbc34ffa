SELECT delivery_id, line_no, member_id AS diagnosis_id, member_name AS diagnosis
FROM @clean_lookups
WHERE table_name = 'dim_diagnoses'
