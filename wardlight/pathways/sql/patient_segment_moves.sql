WITH years AS (
    SELECT patient_id, year(visit_month)::INT AS visit_year, sum(visit_cost)::BIGINT AS billed
    FROM @priced_visits
    WHERE patient_id IS NOT NULL AND visit_month IS NOT NULL
    GROUP BY ALL
),
spends AS (
    SELECT this.*,
        count(earlier.visit_year) AS years_before,
        coalesce(sum(earlier.billed), 0)::BIGINT AS spent
    FROM years AS this
    LEFT JOIN years AS earlier
        ON earlier.patient_id = this.patient_id AND earlier.visit_year < this.visit_year
    GROUP BY ALL
)
SELECT visit_year,
    CASE  -- the published value tiers, before the year and at its end
        WHEN years_before = 0 THEN 'New'
        WHEN spent >= 1500 THEN 'High value' WHEN spent >= 750 THEN 'Mid value' ELSE 'Low value'
    END AS from_segment,
    CASE
        WHEN reached >= 1500 THEN 'High value' WHEN reached >= 750 THEN 'Mid value' ELSE 'Low value'
    END AS to_segment,
    count(*) AS patient_count,
    sum(billed)::BIGINT AS year_billed
FROM (SELECT *, spent + coalesce(billed, 0) AS reached FROM spends)
GROUP BY ALL
