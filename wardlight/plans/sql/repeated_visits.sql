WITH alike AS (
    SELECT * EXCLUDE (visit_id), list(visit_id ORDER BY visit_id) AS ids
    FROM @priced_visits
    GROUP BY ALL
)
SELECT unnest(ids[2:]) AS visit_id, ids[1] AS first_visit_id,
    unnest(generate_series(2, len(ids))) AS copy_no, patient_id, date_of_visit, visit_cost
FROM alike
