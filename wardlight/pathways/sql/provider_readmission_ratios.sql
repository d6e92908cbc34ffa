SELECT provider_id, count(*) AS stays, count(*) FILTER (readmitted) AS readmitted_stays,
    fsum(risk) AS expected_stays,
    readmitted_stays / nullif(expected_stays, 0) AS readmission_ratio,
    (readmitted_stays - expected_stays) / nullif(sqrt(fsum(risk * (1 - risk))), 0) AS z_score
FROM (
    SELECT *,
        avg(readmitted::INT)
            OVER (PARTITION BY diagnosis_id, emergency_visit IS NOT DISTINCT FROM 'Yes') AS risk
    FROM @stay_outcomes
    WHERE provider_id IS NOT NULL
)
GROUP BY provider_id
