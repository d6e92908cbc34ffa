SELECT month(visit_month)::INT AS month_no, monthname(visit_month) AS month_name,
    count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed
FROM @priced_visits
WHERE visit_month IS NOT NULL
GROUP BY ALL
