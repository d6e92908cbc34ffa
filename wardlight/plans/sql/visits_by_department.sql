SELECT department, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed,
    avg(satisfaction_score) AS avg_satisfaction
FROM @described_visits
GROUP BY ALL
