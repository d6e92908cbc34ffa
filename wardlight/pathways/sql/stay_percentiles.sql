SELECT diagnosis, len(days) AS stays,
    days[(stays + 1) // 2] AS median_days,
    days[(9 * stays + 9) // 10] AS p90_days,
    days[-1] AS max_days,
    list_sum(list_transform(days, lambda d: greatest(d - p90_days, 0)))::BIGINT AS excess_days
FROM (
    SELECT diagnosis, list(stay_days ORDER BY stay_days) AS days
    FROM @described_visits
    WHERE stay_days >= 0
    GROUP BY ALL
)
