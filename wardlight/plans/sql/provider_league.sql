SELECT provider_name, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed,
    avg(satisfaction_score) AS avg_satisfaction,
    ((2000 * count(*) FILTER (emergency_visit = 'Yes') // count(*) + 1) // 2 * 0.1)::DECIMAL(5, 1)
        AS emergency_pct
FROM @described_visits
GROUP BY ALL
