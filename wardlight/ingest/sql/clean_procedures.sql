SELECT delivery_id, line_no, member_id AS procedure_id, member_name AS procedure_name
FROM @clean_lookups
WHERE table_name = 'dim_procedures'
