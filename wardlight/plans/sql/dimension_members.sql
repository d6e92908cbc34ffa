SELECT 'department' AS attribute, department AS member FROM dim_departments
UNION SELECT 'diagnosis', diagnosis FROM dim_diagnoses
UNION SELECT 'procedure_name', procedure_name FROM dim_procedures
UNION SELECT 'insurance_provider', insurance_provider FROM dim_insurance
UNION SELECT 'service_type', service_type FROM fact_visits
UNION SELECT 'referral_source', referral_source FROM fact_visits
UNION SELECT 'gender', gender FROM dim_patients
UNION SELECT 'race', race FROM dim_patients
