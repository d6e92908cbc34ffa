SELECT delivery_id, line_no,
    row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS visit_id
FROM visit_lines
WHERE line_no > 1 AND len(string_split(line_text, ',')) = 20
