SELECT column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int')
        AS data_type,
    if(column_name = 'patient_id', 'NO', 'YES') AS is_nullable,
    null_count
FROM (DESCRIBE dim_patients)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dim_patients)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
) USING (column_name)
