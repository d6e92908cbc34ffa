SELECT delivery_id, file_name, line_no,
    list_transform(parts, lambda part: nullif(part, '')) AS fields,
    len(parts) = expected_fields AS well_formed
FROM @delivered_lines
WHERE is_data AND expected_fields IS NOT NULL
