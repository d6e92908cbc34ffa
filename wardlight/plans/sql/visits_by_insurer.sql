SELECT insurance_provider, count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed,
    ((sum(millionths) // count(millionths))::BIGINT * 0.000001)::DECIMAL(38, 6) AS avg_coverage
FROM (SELECT *, (insurance_coverage * 1000000)::BIGINT AS millionths FROM @described_visits)
GROUP BY ALL
