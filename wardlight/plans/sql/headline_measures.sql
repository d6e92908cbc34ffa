SELECT sum(visit_cost)::BIGINT AS total_billed,
    count(*) AS total_visits,
    count(DISTINCT patient_id) AS total_patients_seen,
    (sum(visit_cost) // count(visit_cost))::BIGINT AS avg_visit_cost,
    avg(satisfaction_score) AS avg_satisfaction,
    (sum(stay_days) // count(stay_days))::BIGINT AS avg_length_of_stay_days
FROM @priced_visits
