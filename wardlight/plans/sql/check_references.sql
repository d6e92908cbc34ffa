SELECT table_name, column_name, row_count,
    len(unmatched) - list_count(unmatched) AS null_refs,
    list_count(unmatched) AS orphan_rows,
    list_unique(unmatched)::BIGINT AS orphan_ids
FROM (
    VALUES
        ('fact_visits', 'patient_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT patient_id FROM fact_visits
                ANTI JOIN dim_patients USING (patient_id))),
        ('fact_visits', 'provider_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT provider_id FROM fact_visits
                ANTI JOIN dim_providers USING (provider_id))),
        ('fact_visits', 'department_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT department_id FROM fact_visits
                ANTI JOIN dim_departments USING (department_id))),
        ('fact_visits', 'diagnosis_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT diagnosis_id FROM fact_visits
                ANTI JOIN dim_diagnoses USING (diagnosis_id))),
        ('fact_visits', 'procedure_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT procedure_id FROM fact_visits
                ANTI JOIN dim_procedures USING (procedure_id))),
        ('fact_visits', 'insurance_id', (SELECT count(*) FROM fact_visits),
            ARRAY(SELECT insurance_id FROM fact_visits
                ANTI JOIN dim_insurance USING (insurance_id))),
        ('dim_patients', 'city_id', (SELECT count(*) FROM dim_patients),
            ARRAY(SELECT city_id FROM dim_patients
                ANTI JOIN dim_cities USING (city_id)))
) AS links (table_name, column_name, row_count, unmatched)
