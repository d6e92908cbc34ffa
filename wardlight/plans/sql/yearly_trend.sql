SELECT year(visit_month)::INT AS visit_year, count(*) AS total_visits,
    count(DISTINCT patient_id) AS patients, sum(visit_cost)::BIGINT AS total_billed,
    avg(satisfaction_score) AS avg_satisfaction
FROM @priced_visits
WHERE visit_month IS NOT NULL
GROUP BY ALL
