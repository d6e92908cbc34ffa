SELECT diagnosis, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed
FROM @described_visits
GROUP BY ALL
