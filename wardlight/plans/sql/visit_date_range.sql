SELECT *, date_diff('month', first_visit, last_visit)::INT AS activity_span_months
FROM (SELECT min(date_of_visit) AS first_visit, max(date_of_visit) AS last_visit FROM fact_visits)
