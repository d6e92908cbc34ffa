SELECT measure_name, measure_value
FROM (
    SELECT COLUMNS(*)::DECIMAL(18, 2)
    FROM (
        SELECT count(*) AS "Total Visits",
            count(DISTINCT patient_id) AS "Total Patients Seen",
            sum(visit_cost) AS "Total Billed (Treat+Med)",
            sum(visit_cost) // count(visit_cost) AS "Avg Visit Cost",
            ((200 * sum(satisfaction_score) // count(satisfaction_score) + 1) // 2)::INT * 0.01
                AS "Avg Satisfaction (1-10)",
            sum((emergency_visit IS NOT DISTINCT FROM 'Yes')::INT) AS "Emergency Visits",
            sum((payment_status IS NOT DISTINCT FROM 'Pending')::INT) AS "Pending Payments"
        FROM @priced_visits
    )
)
UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(*)))
