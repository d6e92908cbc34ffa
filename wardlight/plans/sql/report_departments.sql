WITH departments AS (
    SELECT known.department_id, department,
        count(*) AS total_visits,
        count(DISTINCT patient_id) AS unique_patients,
        sum(visit_cost)::BIGINT AS total_billed,
        (200 * sum(satisfaction_score) // count(satisfaction_score))::INT AS score_halves,
        2000 * count(*) FILTER (emergency_visit = 'Yes') // count(*) AS emergency_halves,
        2000 * count(*) FILTER (payment_status = 'Pending') // count(*) AS pending_halves,
        (20000 * sum(visit_cost) // nullif(@total_billed, 0))::BIGINT AS share_halves
    FROM @priced_visits AS visit
    LEFT JOIN dim_departments AS known ON known.department_id = visit.department_id
    GROUP BY known.department_id, department
)
SELECT department_id, department, total_visits, unique_patients, total_billed,
    total_billed // total_visits AS avg_billed_per_visit,
    try_cast((score_halves + 1) // 2 * 0.01 AS DECIMAL(4, 2)) AS avg_satisfaction,
    ((emergency_halves + 1) // 2 * 0.1)::DECIMAL(5, 1) AS emergency_pct,
    ((pending_halves + 1) // 2 * 0.1)::DECIMAL(5, 1) AS pending_payment_pct,
    concat((share_halves + sign(share_halves)) // 2 * 0.01, ' %') AS pct_of_total_billed
FROM departments
