WITH mended AS (
    SELECT * REPLACE (
        CASE lower(regexp_extract(service_type, '^ *([A-Za-z]+) *$', 1))
            WHEN 'outpatient' THEN 'Outpatient' WHEN 'inpatient' THEN 'Inpatient'
            WHEN 'emergency' THEN 'Emergency' ELSE service_type
        END AS service_type,
        CASE lower(regexp_extract(emergency_visit, '^ *([A-Za-z]+) *$', 1))
            WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE emergency_visit
        END AS emergency_visit,
        CASE lower(regexp_extract(payment_status, '^ *([A-Za-z]+) *$', 1))
            WHEN 'paid' THEN 'Paid' WHEN 'pending' THEN 'Pending' ELSE payment_status
        END AS payment_status
    )
    FROM fact_visits
)
-- Within the two subqueries, the mended visits hide the stored ones.
SELECT visit_id,
    CASE
        WHEN visit_id IN (WITH fact_visits AS (FROM mended) SELECT visit_id FROM @repeated_visits)
            THEN 'repeat'
        WHEN m.patient_id NOT IN (SELECT patient_id FROM dim_patients)
            OR m.provider_id NOT IN (SELECT provider_id FROM dim_providers)
            OR m.department_id NOT IN (SELECT department_id FROM dim_departments)
            OR m.diagnosis_id NOT IN (SELECT diagnosis_id FROM dim_diagnoses)
            OR m.procedure_id NOT IN (SELECT procedure_id FROM dim_procedures)
            OR m.insurance_id NOT IN (SELECT insurance_id FROM dim_insurance)
            THEN 'unknown_reference'
        WHEN visit_id IN (WITH fact_visits AS (FROM mended) SELECT visit_id FROM @check_visit_rules)
            THEN 'broken_rule'
        ELSE 'accepted'
    END AS outcome,
    m.service_type, m.emergency_visit, m.payment_status,
    (m.service_type, m.emergency_visit, m.payment_status)
        IS DISTINCT FROM (v.service_type, v.emergency_visit, v.payment_status) AS was_mended,
    v.visit_cost
FROM mended AS m
JOIN @priced_visits AS v USING (visit_id)
