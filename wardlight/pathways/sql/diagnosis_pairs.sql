WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_id) AS holders
    FROM (SELECT DISTINCT patient_id, diagnosis_id FROM fact_visits)
    WHERE patient_id IS NOT NULL AND diagnosis_id IS NOT NULL
)
SELECT *,
    shared_patients * (SELECT count(DISTINCT patient_id) FROM held) / (patients_a * patients_b)
        AS lift
FROM (
    SELECT a.diagnosis_id AS diagnosis_a, b.diagnosis_id AS diagnosis_b,
        a.holders AS patients_a, b.holders AS patients_b, count(*) AS shared_patients
    FROM held AS a
    JOIN held AS b ON a.patient_id = b.patient_id AND a.diagnosis_id < b.diagnosis_id
    GROUP BY ALL
)
WHERE shared_patients >= 2
