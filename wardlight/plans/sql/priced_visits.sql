-- Every visit with its bill, its length of stay and its month.
SELECT *,
    treatment_cost::BIGINT + medication_cost AS visit_cost,
    (discharge_date - admitted_date)::INT AS stay_days,
    date_trunc('month', date_of_visit)::DATE AS visit_month
FROM fact_visits
