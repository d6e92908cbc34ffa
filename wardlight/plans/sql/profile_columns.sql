SELECT 'fact_visits' AS table_name, * FROM @profile_visit_columns
UNION ALL
SELECT 'dim_patients', * FROM @profile_patient_columns
