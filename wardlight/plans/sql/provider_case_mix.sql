SELECT provider_id, count(*) AS costed_visits, sum(visit_cost)::BIGINT AS total_billed,
    if(abs(fsum(expected)) <= 1e-15 * fsum(abs(expected)), 0, fsum(expected)) AS expected_billed,
    total_billed / nullif(expected_billed, 0) AS cost_ratio
FROM (
    SELECT *,
        avg(visit_cost) OVER (PARTITION BY diagnosis_id, procedure_id, service_type) AS expected
    FROM @priced_visits
    WHERE visit_cost IS NOT NULL
)
GROUP BY provider_id
