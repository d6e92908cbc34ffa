SELECT 'spark_catalog' AS table_catalog, 'gold' AS table_schema, table_name,
    if(table_name LIKE 'report%', 'VIEW', 'BASE TABLE') AS table_type, row_count
FROM (
    VALUES
        ('fact_visits', (SELECT count(*) FROM fact_visits)),
        ('dim_patients', (SELECT count(*) FROM dim_patients)),
        ('dim_providers', (SELECT count(*) FROM dim_providers)),
        ('dim_cities', (SELECT count(*) FROM dim_cities)),
        ('dim_departments', (SELECT count(*) FROM dim_departments)),
        ('dim_diagnoses', (SELECT count(*) FROM dim_diagnoses)),
        ('dim_procedures', (SELECT count(*) FROM dim_procedures)),
        ('dim_insurance', (SELECT count(*) FROM dim_insurance)),
        ('report_patients', (SELECT count(*) FROM @report_patients)),
        ('report_providers', (SELECT count(*) FROM @report_providers)),
        ('report_departments', (SELECT count(*) FROM @report_departments))
) AS counted (table_name, row_count)
