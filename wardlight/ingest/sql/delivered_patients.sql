-- Each patient's winning line in each delivery, with what was stored for them before it.
WITH delivered AS (
    SELECT *, [patient_name, gender, age::VARCHAR, city_id::VARCHAR, race] AS attributes
    FROM @clean_patients
    WHERE patient_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_id, patient_id)
)
SELECT *, lag(attributes) OVER (PARTITION BY patient_id ORDER BY delivery_id) AS stored
FROM delivered
