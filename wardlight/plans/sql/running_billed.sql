SELECT visit_month, sum(visit_cost)::BIGINT AS total_billed, avg(visit_cost) AS avg_cost,
    sum(sum(visit_cost)) OVER months::BIGINT AS running_total_billed,
    avg(avg(visit_cost)) OVER (months ROWS 2 PRECEDING) AS moving_avg_3m_cost
FROM @priced_visits
WHERE visit_month IS NOT NULL
GROUP BY visit_month
WINDOW months AS (ORDER BY visit_month)
