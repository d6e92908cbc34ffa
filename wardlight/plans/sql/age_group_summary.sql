SELECT
    CASE  -- the published age groups
        WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
        WHEN age < 60 THEN '50-59' ELSE '60+'
    END AS age_group,
    count(*) AS total_visits,
    (sum(visit_cost) // count(visit_cost))::BIGINT AS avg_visit_cost,
    avg(satisfaction_score) AS avg_satisfaction
FROM @described_visits
GROUP BY ALL
