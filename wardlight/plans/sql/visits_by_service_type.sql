SELECT service_type, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed,
    avg(satisfaction_score) AS avg_satisfaction
FROM @priced_visits
GROUP BY ALL
