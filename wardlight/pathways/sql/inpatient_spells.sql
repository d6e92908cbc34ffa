WITH stays AS (SELECT * FROM @priced_visits WHERE patient_id IS NOT NULL AND stay_days >= 0),
openings AS (
    SELECT DISTINCT patient_id, admitted_date AS spell_start
    FROM stays AS stay
    WHERE NOT EXISTS (
        SELECT 1
        FROM stays AS earlier
        WHERE earlier.patient_id = stay.patient_id
            AND earlier.admitted_date < stay.admitted_date
            AND earlier.discharge_date >= stay.admitted_date
    )
)
SELECT stays.patient_id, spell_start, max(discharge_date) AS spell_end,
    (spell_end - spell_start)::INT AS spell_days,
    count(*) AS stays, sum(visit_cost)::BIGINT AS total_billed
FROM stays
ASOF JOIN openings ON stays.patient_id = openings.patient_id AND admitted_date >= spell_start
GROUP BY stays.patient_id, spell_start
