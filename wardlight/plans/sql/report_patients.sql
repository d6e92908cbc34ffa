SELECT patient_id, patient_name, gender, age,
    CASE  -- the published age groups
        WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
        WHEN age < 60 THEN '50-59' ELSE '60+'
    END AS age_group,
    race,
    count(*) AS total_visits,
    sum(visit_cost)::BIGINT AS total_spend,
    avg(satisfaction_score) AS avg_satisfaction,
    count(DISTINCT department_id) AS distinct_departments,
    count(DISTINCT diagnosis_id) AS distinct_diagnoses,
    min(date_of_visit) AS first_visit,
    max(date_of_visit) AS last_visit,
    date_diff('month', last_visit, DATE '2026-01-01')::INT AS recency_months,
    total_spend // total_visits AS avg_cost_per_visit,
    CASE  -- the published value tiers
        WHEN total_spend >= 1500 THEN 'High value' WHEN total_spend >= 750 THEN 'Mid value'
        ELSE 'Low value'
    END AS value_segment
FROM @priced_visits
LEFT JOIN dim_patients USING (patient_id)
WHERE visit_month IS NOT NULL
GROUP BY patient_id, patient_name, gender, age, race
