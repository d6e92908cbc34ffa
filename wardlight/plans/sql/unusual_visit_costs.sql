SELECT visit_id, diagnosis_id, service_type, visit_cost,
    min(visit_cost) FILTER (reached >= 0.25) OVER peers AS q1_cost,
    min(visit_cost) FILTER (reached >= 0.75) OVER peers AS q3_cost
FROM (
    SELECT *,
        cume_dist() OVER (PARTITION BY diagnosis_id, service_type ORDER BY visit_cost) AS reached
    FROM @priced_visits
    WHERE visit_cost IS NOT NULL
)
WINDOW peers AS (PARTITION BY diagnosis_id, service_type)
QUALIFY greatest(visit_cost - q3_cost, q1_cost - visit_cost) > 3 * (q3_cost - q1_cost)
