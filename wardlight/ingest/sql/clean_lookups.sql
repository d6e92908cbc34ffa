SELECT delivery_id, 'dim_' || file_name[:-5] AS table_name, line_no,
    integers[1] AS member_id,
    if(file_name = 'cities.csv', fields[2], last_text) AS member_name,
    if(file_name = 'cities.csv', last_text, NULL) AS region
FROM @readable_lines
WHERE len(fields) <= 3
