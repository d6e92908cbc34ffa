-- The well-formed lines, with every field read as trimmed text and as an integer.
SELECT delivery_id, file_name, line_no, fields,
    replace(fields[-1], chr(13), '') AS last_text,
    list_transform(fields, lambda f: regexp_replace(f, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        AS trimmed,
    list_transform(trimmed, lambda f: try_cast(regexp_extract(f, '^[-+]?\d+$') AS BIGINT))
        AS integers
FROM @stage_csv
WHERE well_formed
