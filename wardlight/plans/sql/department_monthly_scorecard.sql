SELECT *,
    sum(total_billed) OVER history::BIGINT AS running_total_billed,
    total_billed - lag(total_billed) OVER history AS mom_change,
    total_billed / nullif(sum(total_billed) OVER (PARTITION BY visit_month), 0) AS share_of_month,
    rank() OVER (PARTITION BY visit_month ORDER BY total_billed DESC NULLS LAST)::INT AS month_rank
FROM (
    SELECT department, visit_month,
        count(*) AS total_visits, sum(visit_cost)::BIGINT AS total_billed
    FROM @described_visits
    WHERE visit_month IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY department ORDER BY visit_month)
