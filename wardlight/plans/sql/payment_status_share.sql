SELECT *,
    ((2000 * total_visits // (SELECT count(*) FROM fact_visits) + 1) // 2 * 0.1) || ' %' AS share
FROM (SELECT payment_status, count(*) AS total_visits FROM fact_visits GROUP BY ALL)
