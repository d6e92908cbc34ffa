SELECT max(delivery_id)
FROM (
    SELECT delivery_id
    FROM @check_primary_keys
    GROUP BY ALL
    HAVING bool_and(file_present) AND sum(malformed_lines + null_keys + duplicate_keys) = 0
)
