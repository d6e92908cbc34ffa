SELECT
    CASE  -- the published cost bands
        WHEN visit_cost < 250 THEN 'A. Under 250' WHEN visit_cost < 500 THEN 'B. 250-499'
        WHEN visit_cost < 750 THEN 'C. 500-749' WHEN visit_cost < 1000 THEN 'D. 750-999'
        ELSE 'E. 1000+'
    END AS cost_band,
    count(*) AS visit_count
FROM @priced_visits
GROUP BY ALL
