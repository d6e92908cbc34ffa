-- Each step of a patient from one provider to another.
SELECT patient_id, provider_id AS sender,
    lead(provider_id) OVER (PARTITION BY patient_id ORDER BY date_of_visit, visit_id) AS receiver
FROM fact_visits
WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND date_of_visit IS NOT NULL
QUALIFY sender <> receiver
