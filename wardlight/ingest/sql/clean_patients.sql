SELECT delivery_id, line_no,
    integers[1] AS patient_id, fields[2] AS patient_name, fields[3] AS gender,
    try_cast(integers[4] AS INT) AS age, integers[5] AS city_id, last_text AS race
FROM @readable_lines
WHERE file_name = 'patients.csv'
