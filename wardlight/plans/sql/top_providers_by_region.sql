SELECT *, rank() OVER (PARTITION BY region ORDER BY total_billed DESC NULLS LAST)::INT AS rnk
FROM (
    SELECT region, provider_id, provider_name,
        count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed
    FROM @described_visits
    WHERE provider_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rnk <= 3
