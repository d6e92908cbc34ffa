SELECT visit_id, date_of_visit, patient_id, gender, age, race, city, region, provider_id,
    provider_name, department, diagnosis, procedure_name, insurance_provider, service_type,
    emergency_visit, payment_status, satisfaction_score, visit_cost, stay_days
FROM @described_visits
