SELECT patient_id, patient_name, gender, age, city_id, race,
    min(delivery_id) OVER patient AS first_delivery_id,
    max(delivery_id) OVER patient AS last_delivery_id,
    count(stored) FILTER (stored IS DISTINCT FROM attributes) OVER patient AS revisions
FROM @delivered_patients
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY delivery_id = last_delivery_id
