SELECT insurance_provider,
    CASE
        WHEN days_open > 365 THEN '366+'
        WHEN days_open > 90 THEN '91-365'
        WHEN days_open > 30 THEN '31-90'
        WHEN days_open IS NOT NULL THEN '0-30'
        ELSE 'Undated'
    END AS age_band,
    count(*) AS pending_visits,
    sum(visit_cost)::BIGINT AS pending_billed,
    sum(coalesce(insurance_coverage, 0)) FILTER (visit_cost IS NOT NULL)::DECIMAL(24, 2)
        AS covered_amount,
    sum(visit_cost - coalesce(insurance_coverage, 0))::DECIMAL(24, 2) AS uncovered_amount
FROM (SELECT *, DATE '2026-01-01' - date_of_visit AS days_open FROM @described_visits)
WHERE payment_status = 'Pending'
GROUP BY ALL
