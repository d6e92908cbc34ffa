SELECT grouping(visit_year, region, department, service_type)::INT AS rolled_up,
    visit_year, region, department, service_type,
    count(*) AS total_visits, count(DISTINCT patient_id) AS unique_patients,
    sum(visit_cost)::BIGINT AS total_billed, avg(satisfaction_score) AS avg_satisfaction
FROM (SELECT *, year(visit_month)::INT AS visit_year FROM @described_visits)
GROUP BY CUBE (visit_year, region, department, service_type)
HAVING total_visits > 0
