WITH emergencies AS (SELECT * FROM fact_visits WHERE emergency_visit = 'Yes')
SELECT patient_id, max(recent_visits) AS peak_visits,
    min(day) AS first_flagged, max(day) AS last_flagged
FROM (
    SELECT patient_id, day, count(*) AS recent_visits
    FROM (SELECT DISTINCT patient_id, date_of_visit AS day FROM emergencies)
    JOIN emergencies USING (patient_id)
    WHERE day - date_of_visit BETWEEN 0 AND 364
    GROUP BY ALL
)
WHERE recent_visits >= 5
GROUP BY ALL
