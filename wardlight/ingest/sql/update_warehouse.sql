WITH delivered AS (
    SELECT delivery_id, line_no, struct_pack(*COLUMNS(* EXCLUDE (delivery_id, line_no))) AS visit,
        (date_of_visit, patient_id, provider_id, department_id, diagnosis_id, procedure_id,
            insurance_id) AS identity
    FROM @clean_visits
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, identity ORDER BY line_no) AS copy_no
    FROM delivered
),
compared AS (
    SELECT *, lag(visit) OVER (PARTITION BY identity, copy_no ORDER BY delivery_id) AS before
    FROM numbered
),
histories AS (
    SELECT arg_max(visit, delivery_id) AS latest, arg_min(line_no, delivery_id) AS first_line,
        min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id,
        count(*) FILTER (visit IS DISTINCT FROM before) - 1 AS revisions
    FROM compared
    GROUP BY identity, copy_no
)
SELECT row_number() OVER (ORDER BY first_delivery_id, first_line) AS visit_id, latest.*,
    first_delivery_id, last_delivery_id, revisions
FROM histories
