SELECT delivery_id, line_no, member_id AS insurance_id, member_name AS insurance_provider
FROM @clean_lookups
WHERE table_name = 'dim_insurance'
