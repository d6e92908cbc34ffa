-- Every patient's stay, with whether an admission followed within thirty days.
SELECT *,
    EXISTS (
        SELECT 1
        FROM (SELECT DISTINCT patient_id, admitted_date FROM fact_visits) AS later
        WHERE later.patient_id = stay.patient_id
            AND later.admitted_date - stay.discharge_date BETWEEN 1 AND 30
    ) AS readmitted
FROM @priced_visits AS stay
WHERE patient_id IS NOT NULL AND stay_days >= 0
