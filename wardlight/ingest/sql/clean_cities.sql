SELECT delivery_id, line_no, member_id AS city_id, member_name AS city, region
FROM @clean_lookups
WHERE table_name = 'dim_cities'
