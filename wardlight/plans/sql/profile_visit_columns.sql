SELECT column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int')
        AS data_type,
    if(column_name = 'visit_id', 'NO', 'YES') AS is_nullable,
    null_count
FROM (DESCRIBE fact_visits)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_visits)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
) USING (column_name)
