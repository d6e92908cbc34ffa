SELECT department, visit_month, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed,
    avg(satisfaction_score) AS avg_satisfaction,
    count(*) FILTER (emergency_visit = 'Yes') AS emergency_visits,
    count(*) FILTER (payment_status = 'Pending') AS pending_payments
FROM @described_visits
WHERE visit_month IS NOT NULL
GROUP BY ALL
