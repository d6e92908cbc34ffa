SELECT department, total_billed, overall_billed,
    concat((halves + sign(halves)) // 2 * 0.01, ' %') AS pct_of_total
FROM (
    SELECT *, @total_billed AS overall_billed,
        (20000::HUGEINT * total_billed // nullif(@total_billed, 0))::BIGINT AS halves
    FROM @visits_by_department
)
