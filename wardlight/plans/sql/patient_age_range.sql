SELECT min(age) AS youngest_patient, max(age) AS oldest_patient,
    (sum(age) // count(age))::BIGINT AS average_age
FROM dim_patients
