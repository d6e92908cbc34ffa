-- Every visit with the attributes of all seven dimensions.
SELECT *
FROM @priced_visits
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN dim_cities USING (city_id)
LEFT JOIN (SELECT provider_id, provider_name FROM dim_providers) USING (provider_id)
LEFT JOIN dim_departments USING (department_id)
LEFT JOIN dim_diagnoses USING (diagnosis_id)
LEFT JOIN dim_procedures USING (procedure_id)
LEFT JOIN dim_insurance USING (insurance_id)
