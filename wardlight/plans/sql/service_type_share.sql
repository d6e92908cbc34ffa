SELECT service_type, total_visits,
    ((20000 * total_visits // (SELECT count(*) FROM fact_visits) + 1) // 2 * 0.01) || ' %'
        AS pct_of_visits
FROM @visits_by_service_type
