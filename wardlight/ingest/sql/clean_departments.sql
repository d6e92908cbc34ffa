SELECT delivery_id, line_no, member_id AS department_id, member_name AS department
FROM @clean_lookups
WHERE table_name = 'dim_departments'
