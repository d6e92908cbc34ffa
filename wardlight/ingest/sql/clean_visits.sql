WITH lines AS (
    SELECT *,
        list_transform(trimmed, lambda f: if(
            regexp_full_match(f, '\d{1,2}/\d{1,2}/\d{4}') AND f NOT LIKE '%/0000',
            try_strptime(f, '%m/%d/%Y')::DATE,
            NULL
        )) AS dates
    FROM @readable_lines
    WHERE file_name = 'visits.csv'
)
SELECT delivery_id, line_no,
    dates[1] AS date_of_visit,
    integers[2] AS patient_id,
    integers[3] AS provider_id,
    integers[4] AS department_id,
    integers[5] AS diagnosis_id,
    integers[6] AS procedure_id,
    integers[7] AS insurance_id,
    fields[8] AS service_type,
    try_cast(integers[9] AS INT) AS treatment_cost,
    try_cast(integers[10] AS INT) AS medication_cost,
    dates[11] AS follow_up_date,
    try_cast(integers[12] AS UTINYINT)::SMALLINT AS satisfaction_score,
    fields[13] AS referral_source,
    fields[14] AS emergency_visit,
    fields[15] AS payment_status,
    dates[17] AS admitted_date,
    dates[16] AS discharge_date,
    nullif(fields[18], 'N/A') AS room_type,
    if(
        regexp_full_match(trimmed[19], '[-+]?(\d*\.\d+|\d+\.?)'),
        try_cast(trimmed[19] AS DECIMAL(10, 2)),
        NULL
    ) AS insurance_coverage,
    try_cast(integers[20] AS INT) AS room_daily_charge
FROM lines
