SELECT delivery_id, line_no,
    integers[1] AS provider_id, fields[2] AS provider_name, fields[3] AS gender,
    fields[4] AS nationality, try_cast(integers[5] AS INT) AS age, last_text AS image_url
FROM @readable_lines
WHERE file_name = 'providers.csv'
