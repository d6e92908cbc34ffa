SELECT region, date_of_visit + later::INT AS window_end,
    count(*) AS total_visits, count(*) FILTER (emergency_visit = 'Yes') AS emergency_visits,
    ((2000 * emergency_visits // total_visits + 1) // 2 * 0.1)::DECIMAL(5, 1) AS emergency_pct
FROM (SELECT *, unnest(range(7)) AS later FROM @described_visits WHERE visit_month IS NOT NULL)
GROUP BY region, window_end
