SELECT patient_id, row_number() OVER versions::INT AS version_no,
    patient_name, gender, age, city_id, race,
    delivery_id AS from_delivery_id, lead(delivery_id) OVER versions AS until_delivery_id
FROM @delivered_patients
WHERE stored IS DISTINCT FROM attributes
WINDOW versions AS (PARTITION BY patient_id ORDER BY delivery_id)
