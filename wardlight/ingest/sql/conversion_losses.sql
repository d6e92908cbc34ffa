WITH raw AS (
    SELECT delivery_id, line_no, unnest(trimmed) AS text,
        unnest([
            'date_of_visit', 'patient_id', 'provider_id', 'department_id', 'diagnosis_id',
            'procedure_id', 'insurance_id', NULL, 'treatment_cost', 'medication_cost',
            'follow_up_date', 'satisfaction_score', NULL, NULL, NULL, 'discharge_date',
            'admitted_date', NULL, 'insurance_coverage', 'room_daily_charge'
        ]) AS column_name
    FROM @readable_lines
    WHERE file_name = 'visits.csv'
),
cleaned AS (
    UNPIVOT (
        SELECT delivery_id, line_no, COLUMNS(* EXCLUDE (delivery_id, line_no))::VARCHAR
        FROM @clean_visits
    )
    ON COLUMNS(* EXCLUDE (delivery_id, line_no))
    INTO NAME column_name VALUE kept
)
SELECT delivery_id, column_name,
    count(*) FILTER (coalesce(text, '') = '') AS blank_values,
    count(kept) AS converted_values,
    count(*) FILTER (text <> '' AND kept IS NULL) AS lost_values
FROM raw
LEFT JOIN cleaned USING (delivery_id, line_no, column_name)
WHERE column_name IS NOT NULL
GROUP BY ALL
