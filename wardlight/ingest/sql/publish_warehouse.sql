WITH audited AS @check_primary_keys,
offers AS (
    SELECT delivery_id,
        max(if(is_sound, delivery_id, NULL)) OVER (ORDER BY delivery_id) AS held_delivery_id
    FROM (
        SELECT delivery_id,
            bool_and(file_present AND malformed_lines + null_keys + duplicate_keys = 0) AS is_sound
        FROM audited
        GROUP BY ALL
    )
),
visits AS (
    SELECT visit.*, known.department_id AS known_id, treatment_cost::BIGINT + medication_cost AS cost
    FROM @clean_visits AS visit
    LEFT JOIN @clean_departments AS known USING (delivery_id, department_id)
),
figures AS (
    SELECT delivery_id, table_name, row_count, NULL AS billed FROM audited
    UNION ALL
    SELECT delivery_id, 'report_' || unnest(['patients', 'providers', 'departments']), 0, NULL
    FROM offers
    UNION ALL
    SELECT delivery_id, 'fact_visits', 0, cost FROM visits
    UNION ALL
    SELECT delivery_id, 'report_patients', 1, sum(cost)
    FROM visits WHERE date_of_visit IS NOT NULL GROUP BY delivery_id, patient_id
    UNION ALL
    SELECT delivery_id, 'report_providers', 1, sum(cost) FROM visits GROUP BY delivery_id, provider_id
    UNION ALL
    SELECT delivery_id, 'report_departments', 1, sum(cost) FROM visits GROUP BY delivery_id, known_id
)
SELECT offers.delivery_id, table_name, held_delivery_id, sum(row_count)::BIGINT AS row_count,
    sum(billed)::BIGINT AS total_billed
FROM offers
JOIN figures ON figures.delivery_id = held_delivery_id
GROUP BY ALL
