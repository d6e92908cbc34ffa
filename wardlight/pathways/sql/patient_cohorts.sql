WITH visits AS (
    SELECT *, min(visit_month) OVER (PARTITION BY patient_id) AS cohort_month
    FROM @priced_visits
    WHERE patient_id IS NOT NULL AND visit_month IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, visit_month)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size,
    active_patients / cohort_size AS return_rate, sum(visit_cost)::BIGINT AS total_billed
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
