SELECT visit_id, rule_name
FROM (
    SELECT visit_id,
        satisfaction_score < 1 OR satisfaction_score > 10 AS score_range,
        visit.service_type NOT IN ('Outpatient', 'Inpatient', 'Emergency') AS service_type,
        visit.emergency_visit NOT IN ('Yes', 'No') AS emergency_visit,
        visit.payment_status NOT IN ('Paid', 'Pending') AS payment_status,
        (admitted_date IS NOT NULL OR discharge_date IS NOT NULL)
            AND visit.service_type IS DISTINCT FROM 'Inpatient' AS stay_not_inpatient,
        room_type IS NOT NULL AND admitted_date IS NULL AS room_without_admission,
        stay_days < 0 AS discharge_before_admission
    FROM @priced_visits AS visit
)
UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (visit_id))))
WHERE is_broken
