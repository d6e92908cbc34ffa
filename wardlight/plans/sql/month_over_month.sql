SELECT *, total_billed - prev_month_billed AS mom_change,
    if(
        prev_month_billed IS NULL,
        'First Month',
        CASE sign(mom_change) WHEN 1 THEN 'Up' WHEN -1 THEN 'Down' ELSE 'Flat' END
    ) AS trend
FROM (
    SELECT this.visit_month, this.total_billed, earlier.total_billed AS prev_month_billed
    FROM @monthly_trend AS this
    ASOF LEFT JOIN @monthly_trend AS earlier ON this.visit_month > earlier.visit_month
)
