WITH lines AS @delivered_lines,
expected (file_name, table_name, key_column) AS (
    VALUES
        ('visits.csv', 'fact_visits', 'visit_id'),
        ('patients.csv', 'dim_patients', 'patient_id'),
        ('providers.csv', 'dim_providers', 'provider_id'),
        ('cities.csv', 'dim_cities', 'city_id'),
        ('departments.csv', 'dim_departments', 'department_id'),
        ('diagnoses.csv', 'dim_diagnoses', 'diagnosis_id'),
        ('procedures.csv', 'dim_procedures', 'procedure_id'),
        ('insurance.csv', 'dim_insurance', 'insurance_id')
),
shapes AS (
    SELECT delivery_id, file_name,
        count(*) FILTER (is_data AND len(parts) = expected_fields) AS whole,
        count(*) FILTER (is_data AND len(parts) <> expected_fields) AS broken
    FROM lines
    WHERE expected_fields IS NOT NULL
    GROUP BY ALL
),
keys AS (
    SELECT delivery_id, file_name,
        sum(uses) FILTER (id IS NULL) AS missing, count(id) FILTER (uses > 1) AS repeated
    FROM (
        SELECT delivery_id, file_name, integers[1] AS id, count(*) AS uses
        FROM @readable_lines
        WHERE file_name <> 'visits.csv'
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT delivery_id, table_name, key_column,
    whole IS NOT NULL AS file_present,
    coalesce(whole, 0) AS row_count,
    coalesce(broken, 0) AS malformed_lines,
    coalesce(missing, 0)::BIGINT AS null_keys,
    coalesce(repeated, 0) AS duplicate_keys
FROM (
    SELECT delivery_id, unnest((SELECT list(file_name) FROM expected)) AS file_name
    FROM (SELECT DISTINCT delivery_id FROM lines)
)
JOIN expected USING (file_name)
LEFT JOIN shapes USING (delivery_id, file_name)
LEFT JOIN keys USING (delivery_id, file_name)
