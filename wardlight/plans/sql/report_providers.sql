SELECT provider_id, provider_name, nationality, age AS provider_age,
    count(*) AS total_visits,
    count(DISTINCT patient_id) AS unique_patients,
    sum(visit_cost)::BIGINT AS total_billed,
    total_billed // total_visits AS avg_billed_per_visit,
    try_cast(
        ((200 * sum(satisfaction_score) // count(satisfaction_score) + 1) // 2)::INT * 0.01
        AS DECIMAL(4, 2)
    ) AS avg_satisfaction,
    ((2000 * count(*) FILTER (emergency_visit = 'Yes') // count(*) + 1) // 2 * 0.1)::DECIMAL(5, 1)
        AS emergency_pct,
    count(*) FILTER (service_type = 'Inpatient') AS inpatient_visits,
    (sum(stay_days) // count(stay_days))::BIGINT AS avg_los_days,
    CASE  -- the published quality tiers
        WHEN avg(satisfaction_score) >= 4.5 THEN 'High satisfaction'
        WHEN avg(satisfaction_score) >= 3 THEN 'Mid satisfaction'
        ELSE 'Low satisfaction'
    END AS quality_tier
FROM @priced_visits
LEFT JOIN dim_providers USING (provider_id)
GROUP BY provider_id, provider_name, nationality, age
