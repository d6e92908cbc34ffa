SELECT
    CASE  -- the published value tiers
        WHEN spend >= 1500 THEN 'High value' WHEN spend >= 750 THEN 'Mid value'
        ELSE 'Low value'
    END AS patient_segment,
    count(*) AS patient_count,
    sum(spend)::BIGINT AS segment_spend
FROM (SELECT sum(visit_cost)::BIGINT AS spend FROM @priced_visits GROUP BY patient_id)
GROUP BY ALL
