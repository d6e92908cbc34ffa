SELECT *,
    CASE  -- the published value tiers
        WHEN running_spend >= 1500 THEN 'High value' WHEN running_spend >= 750 THEN 'Mid value'
        ELSE 'Low value'
    END AS value_segment
FROM (
    SELECT visit_id, patient_id, date_of_visit,
        row_number() OVER history AS visit_no,
        (date_of_visit - lag(date_of_visit) OVER history)::INT AS days_since_previous,
        sum(visit_cost) OVER history::BIGINT AS running_spend
    FROM @priced_visits
    WHERE patient_id IS NOT NULL AND date_of_visit IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY date_of_visit, visit_id)
)
